WITH records AS (
    SELECT competition_code, season_id, t_id, count(*) AS played, count(*) FILTER (match_result = 'W') AS won,
           count(*) FILTER (match_result = 'D') AS drawn, count(*) FILTER (match_result = 'L') AS lost
    FROM team_results WHERE match_type = 'Regular'
    GROUP BY ALL
)
SELECT *, 3 * won + drawn AS points,
       (rank() OVER (PARTITION BY competition_code, season_id ORDER BY 3 * won + drawn DESC))::INTEGER AS table_rank
FROM records
