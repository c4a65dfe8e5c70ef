SELECT q_uid, delivery_id, e_uid, qualifier_id, c.code_id AS code_key, q_value
FROM current_qualifiers q
LEFT JOIN sent_codes c ON c.code_type = 'qualifier_type' AND c.sent = q.qualifier_id
UNION ALL
SELECT q.q_uid, NULL, e.e_uid, q.qualifier_id, q.code_key, q.q_value
FROM stored_qualifiers q LEFT JOIN stored_events e USING (event_key)
WHERE NOT EXISTS (SELECT 1 FROM landed_events l WHERE l.q_uid = q.q_uid)
  AND NOT EXISTS (SELECT 1 FROM landed_events l WHERE l.e_uid = e.e_uid)
