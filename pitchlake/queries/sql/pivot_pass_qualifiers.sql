SELECT e_uid, g_uid, team_id, player_id, x, y, coalesce(outcome = 1, false) AS is_completed,
       max(q_number) FILTER (q.qualifier_id = '1') AS pass_length,
       max(q_number) FILTER (q.qualifier_id = '3') AS end_x,
       max(q_number) FILTER (q.qualifier_id = '4') AS end_y,
       max(q_number) FILTER (q.qualifier_id = '5') AS angle,
       max(q.q_value) FILTER (q.qualifier_id = '6') AS pitch_zone,
       count(*) FILTER (q.qualifier_id = '2') > 0 AS is_header,
       count(*) FILTER (q.qualifier_id = '7') > 0 AS is_long_ball,
       count(*) FILTER (q.qualifier_id = '8') > 0 AS is_cross
FROM current_events LEFT JOIN event_qualifiers q USING (e_uid)
WHERE type_id = '1'
GROUP BY ALL
