SELECT team_a, team_b, count(*) AS n_matches, count(*) FILTER (match_winner = team_a) AS a_wins,
       count(*) FILTER (match_winner = team_b) AS b_wins, n_matches - a_wins - b_wins AS draws,
       last(g_id ORDER BY match_date NULLS FIRST, g_id) AS last_g_id, max(match_date) AS last_match_date
FROM (SELECT *, least(home, away) AS team_a, greatest(home, away) AS team_b FROM finished_matches)
GROUP BY team_a, team_b
