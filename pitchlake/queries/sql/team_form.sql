WITH played AS (
    SELECT t_id, g_id, match_date, match_result,
           row_number() OVER (PARTITION BY t_id ORDER BY match_date, g_id) AS match_no
    FROM team_results WHERE match_date IS NOT NULL
)
SELECT t_id, g_id, match_date, match_result,
       coalesce(string_agg(match_result, '') OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS form_before,
       match_no - coalesce(max(match_no) FILTER (match_result = 'L') OVER w, 0) AS unbeaten_run,
       (match_date::DATE - lag(match_date::DATE) OVER w)::INTEGER AS rest_days
FROM played
WINDOW w AS (PARTITION BY t_id ORDER BY match_no)
