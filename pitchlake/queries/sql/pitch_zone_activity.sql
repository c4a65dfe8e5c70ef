SELECT team_id, least(floor(x / 10), 9)::INTEGER AS zone_x, least(floor(y / 20), 4)::INTEGER AS zone_y,
       count(*) FILTER (type_id = '1') AS passes, count(*) FILTER (type_id = '1' AND outcome = 1) AS completed_passes,
       count(*) FILTER (type_id <> '1') AS shots, count(*) FILTER (type_id = '10') AS goals,
       count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS team_share
FROM current_events
WHERE type_id IN ('1', '8', '9', '10') AND team_id IS NOT NULL AND x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
GROUP BY team_id, zone_x, zone_y
