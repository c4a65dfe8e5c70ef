SELECT team_id, passer, receiver, count(*) AS n_passes, count(DISTINCT g_uid) AS n_matches,
       count(*) FILTER (next_type IN ('8', '9', '10')) AS n_to_shot
FROM pass_links
GROUP BY ALL
