WITH counted AS (
    SELECT 'event' AS check_name, delivery_id, e_uid AS key_value,
           count(DISTINCT (event_id, type_id, event_version, x, y, outcome, event_min, event_sec, period_id,
                           team_id, player_id, g_uid)) AS n_variants
    FROM landed_events GROUP BY ALL
    UNION ALL
    SELECT 'qualifier', delivery_id, q_uid, count(DISTINCT (qualifier_id, q_value, e_uid))
    FROM landed_events GROUP BY ALL
    UNION ALL
    SELECT 'match', delivery_id, g_id,
           count(DISTINCT (match_day, match_type, home, away, match_winner, match_period, match_date, match_tz,
                           venue, city, round_type, leg, additional_info, timing_detail_type,
                           timestamp_accuracy_type, timing_type, competition_code, season_id))
    FROM landed_matches GROUP BY ALL
    UNION ALL
    SELECT 'result_team', delivery_id, t_id, count(DISTINCT row(team_name)) FROM landed_teams GROUP BY ALL
    UNION ALL
    SELECT 'squad_team', delivery_id, t_id,
           count(DISTINCT (team_name, official_club_name, short_club_name, symid, country, region_name, team_founded))
    FROM landed_players GROUP BY ALL
    UNION ALL
    SELECT 'bare_match_id', NULL, substr(g_id, 2), count(DISTINCT g_id) FROM landed_matches GROUP BY ALL
    UNION ALL
    SELECT 'code', NULL, code_type || '|' || source_id, count(*) FROM feed_codes GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND n_variants > 1
