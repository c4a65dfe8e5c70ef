WITH named AS (
    SELECT e_uid, delivery_id, landed_at, unnest(['team', 'player', 'match']) AS dim_name,
           unnest(['t' || team_id, 'p' || player_id, 'g' || g_uid]) AS src_uid
    FROM landed_events
)
SELECT dim_name, src_uid, count(DISTINCT e_uid) AS n_events, min(landed_at) AS needed_at, supplied_at,
       (epoch_us(supplied_at) - epoch_us(min(landed_at))) / 1e6 AS wait_seconds
FROM named LEFT JOIN supplied USING (dim_name, src_uid)
WHERE src_uid IS NOT NULL AND coalesce(first_delivery > delivery_id, true)
GROUP BY dim_name, src_uid, supplied_at
