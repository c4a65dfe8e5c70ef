WITH named AS (
    SELECT e_uid, delivery_id, unnest(['team', 'player', 'match']) AS dim_name,
           unnest(['t' || team_id, 'p' || player_id, 'g' || g_uid]) AS src_uid
    FROM current_events
), links AS (
    SELECT *, CASE WHEN src_uid IS NULL THEN 'none' WHEN first_delivery IS NULL THEN 'orphan'
                   WHEN first_delivery <= delivery_id THEN 'linked' ELSE 'repaired' END AS link
    FROM named LEFT JOIN supplied USING (dim_name, src_uid)
)
SELECT e_uid, delivery_id, max(link) FILTER (dim_name = 'team') AS team_link,
       max(link) FILTER (dim_name = 'player') AS player_link, max(link) FILTER (dim_name = 'match') AS match_link
FROM links
GROUP BY ALL
