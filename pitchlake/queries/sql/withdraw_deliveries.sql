WITH remaining AS (
    SELECT * FROM landed_events ANTI JOIN (FROM delivery_states WHERE delivery_state = 'fail') USING (delivery_id)
), events_after AS (
    SELECT * FROM remaining QUALIFY row_number() OVER (PARTITION BY e_uid ORDER BY delivery_id DESC, row_no DESC) = 1
), lists AS (
    SELECT e_uid, delivery_id, string_agg(q_uid, ',' ORDER BY q_uid) AS q_uids
    FROM (SELECT * FROM remaining
          QUALIFY row_number() OVER (PARTITION BY q_uid ORDER BY delivery_id DESC, row_no DESC) = 1)
    GROUP BY ALL
)
SELECT b.e_uid,
       CASE WHEN a.e_uid IS NULL THEN 'removed' WHEN a.delivery_id = b.delivery_id THEN 'kept' ELSE 'restored' END AS fate,
       b.delivery_id AS old_delivery, a.delivery_id, a.event_id, a.type_id, a.event_version, a.x, a.y, a.outcome,
       a.event_min, a.event_sec, a.period_id, a.team_id, a.player_id, a.g_uid, coalesce(q_uids, '') AS q_uids
FROM current_events b
LEFT JOIN events_after a ON a.e_uid = b.e_uid
LEFT JOIN lists l ON l.e_uid = a.e_uid AND l.delivery_id = a.delivery_id
