SELECT 't' || e.team_id AS t_id, c.code_label AS event_type, t.team_name, count(DISTINCT e.e_uid) AS n_events,
       count(q.q_uid) AS n_qualifiers
FROM current_events e
LEFT JOIN current_qualifiers q ON q.e_uid = e.e_uid
LEFT JOIN sent_codes c ON c.code_type = 'event_type' AND c.sent = e.type_id
LEFT JOIN current_teams t ON t.t_id = 't' || e.team_id
GROUP BY ALL
