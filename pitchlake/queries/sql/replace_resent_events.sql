SELECT e.e_uid, CASE WHEN s.e_uid IS NULL THEN 'inserted' ELSE 'replaced' END AS fate, s.event_key AS old_event_key,
       e.delivery_id, e.event_id, c.code_id AS type_key, e.event_version, e.x, e.y, e.outcome, e.event_min,
       e.event_sec, e.period_id, t.dim_key AS team_key, p.dim_key AS player_key, m.dim_key AS match_key
FROM current_events e
LEFT JOIN stored_events s ON s.e_uid = e.e_uid
LEFT JOIN sent_codes c ON c.code_type = 'event_type' AND c.sent = e.type_id
LEFT JOIN stored_keys t ON t.dim_name = 'team' AND t.src_uid = 't' || e.team_id
LEFT JOIN stored_keys p ON p.dim_name = 'player' AND p.src_uid = 'p' || e.player_id
LEFT JOIN stored_keys m ON m.dim_name = 'match' AND m.src_uid = 'g' || e.g_uid
UNION ALL
SELECT e_uid, 'kept', event_key, NULL, event_id, type_key, event_version, x, y, outcome, event_min, event_sec,
       period_id, team_key, player_key, match_key
FROM stored_events ANTI JOIN current_events USING (e_uid)
