WITH offers AS (
    SELECT * FROM (
        SELECT 'match' AS entity, g_id AS uid, delivery_id, row_no,
               [match_day::VARCHAR, match_type, home, away, match_winner, match_period, match_date::VARCHAR, match_tz,
                venue, city, round_type, leg, additional_info, timing_detail_type, timestamp_accuracy_type,
                timing_type, competition_code, season_id::VARCHAR] AS v
        FROM landed_matches
        UNION ALL SELECT 'team', t_id, delivery_id, row_no, [team_name] FROM landed_teams
        UNION ALL
        SELECT 'player', p_id, delivery_id, row_no,
               [first_name, middle_name, last_name, known_name, birth_date::VARCHAR, birth_place, first_nationality,
                player_country, deceased]
        FROM landed_players)
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, uid, delivery_id ORDER BY row_no DESC) = 1
), steps AS (
    SELECT *, lag(v) OVER (PARTITION BY entity, uid ORDER BY delivery_id) AS earlier FROM offers
)
SELECT entity, delivery_id, count(*) FILTER (earlier IS NULL) AS n_new,
       count(earlier) FILTER (v IS DISTINCT FROM earlier) AS n_changed,
       count(*) FILTER (v IS NOT DISTINCT FROM earlier) AS n_unchanged
FROM steps
GROUP BY ALL
