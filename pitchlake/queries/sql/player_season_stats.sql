SELECT 'p' || e.player_id AS p_id, e.season_id, p.last_name, count(*) AS n_events, count(DISTINCT g_uid) AS n_matches,
       count(*) FILTER (type_id = '1') AS passes, count(*) FILTER (type_id = '1' AND outcome = 1) AS completed_passes,
       count(*) FILTER (type_id IN ('8', '9', '10')) AS shots, count(*) FILTER (type_id = '10') AS goals,
       count(*) FILTER (type_id = '2') AS tackles, count(*) FILTER (type_id = '12') AS cards,
       completed_passes / nullif(passes, 0) AS pass_rate
FROM current_events e LEFT JOIN current_players p ON p.p_id = 'p' || e.player_id
WHERE e.player_id IS NOT NULL
GROUP BY e.player_id, e.season_id, p.last_name
