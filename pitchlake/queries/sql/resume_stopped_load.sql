WITH deliveries AS (
    SELECT delivery_id,
           CASE delivery_state WHEN 'success' THEN 'done' WHEN 'fail' THEN 'refused' ELSE 'resumed' END AS handling
    FROM (SELECT DISTINCT delivery_id FROM landed_events) LEFT JOIN delivery_states USING (delivery_id)
), loaded AS (
    SELECT * FROM landed_events JOIN deliveries USING (delivery_id) WHERE handling <> 'refused'
), final_events AS (
    SELECT e_uid, max(delivery_id) AS delivery_id FROM loaded WHERE e_uid IS NOT NULL GROUP BY ALL
), last_sent AS (
    SELECT * FROM loaded WHERE q_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q_uid ORDER BY delivery_id DESC, row_no DESC) = 1
)
SELECT d.delivery_id, d.handling, count(DISTINCT e.e_uid) AS n_events, count(q.q_uid) AS n_qualifiers
FROM deliveries d
LEFT JOIN final_events e ON e.delivery_id = d.delivery_id
LEFT JOIN last_sent q ON q.delivery_id = e.delivery_id AND q.e_uid = e.e_uid
GROUP BY ALL
