SELECT g_uid, team_id, count(*) AS n_events, count(*) FILTER (type_id = '1') AS passes,
       count(*) FILTER (type_id = '1' AND outcome = 1) AS completed_passes,
       count(*) FILTER (type_id IN ('8', '9', '10')) AS shots, count(*) FILTER (type_id = '10') AS goals,
       count(*) FILTER (type_id = '12') AS cards, max(event_min) AS latest_minute
FROM current_events
GROUP BY ALL
