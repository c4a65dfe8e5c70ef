WITH stated AS (
    SELECT g_uid, home_team_id, away_team_id,
           CASE WHEN regexp_full_match(home_score, '-?[0-9]{1,9}') THEN home_score::INTEGER END AS stated_home,
           CASE WHEN regexp_full_match(away_score, '-?[0-9]{1,9}') THEN away_score::INTEGER END AS stated_away
    FROM landed_events WHERE g_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g_uid ORDER BY delivery_id DESC, row_no DESC) = 1
), counted AS (
    SELECT s.*, count(*) FILTER (e.team_id = s.home_team_id) AS counted_home,
           count(*) FILTER (e.team_id = s.away_team_id) AS counted_away
    FROM stated s LEFT JOIN current_events e ON e.g_uid = s.g_uid AND e.type_id = '10'
    GROUP BY ALL
)
SELECT c.*,
       CASE WHEN stated_home + stated_away IS NOT NULL
            THEN stated_home = counted_home AND stated_away = counted_away END AS score_agrees,
       CASE WHEN m.match_period = 'FullTime' THEN m.match_winner IS NOT DISTINCT FROM
            't' || CASE sign(counted_home - counted_away) WHEN 1 THEN home_team_id WHEN -1 THEN away_team_id END
       END AS winner_agrees
FROM counted c LEFT JOIN current_matches m ON m.g_id = 'g' || c.g_uid
