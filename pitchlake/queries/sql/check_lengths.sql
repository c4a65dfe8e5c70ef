WITH cells AS (
    SELECT 'landed_events' AS landed_table, * FROM (
        UNPIVOT (SELECT delivery_id, row_no, COLUMNS(* EXCLUDE (delivery_id, row_no))::VARCHAR FROM landed_events)
        ON COLUMNS(* EXCLUDE (delivery_id, row_no)))
    UNION ALL SELECT 'landed_matches', * FROM (
        UNPIVOT (SELECT delivery_id, row_no, COLUMNS(* EXCLUDE (delivery_id, row_no))::VARCHAR FROM landed_matches)
        ON COLUMNS(* EXCLUDE (delivery_id, row_no)))
    UNION ALL SELECT 'landed_teams', * FROM (
        UNPIVOT (SELECT delivery_id, row_no, COLUMNS(* EXCLUDE (delivery_id, row_no))::VARCHAR FROM landed_teams)
        ON COLUMNS(* EXCLUDE (delivery_id, row_no)))
    UNION ALL SELECT 'landed_players', * FROM (
        UNPIVOT (SELECT delivery_id, row_no, COLUMNS(* EXCLUDE (delivery_id, row_no))::VARCHAR FROM landed_players)
        ON COLUMNS(* EXCLUDE (delivery_id, row_no)))
), limits AS (
    SELECT landed_table, max_length, unnest(fields) AS name
    FROM (VALUES
        ('landed_events', 25, ['e_uid', 'event_id', 'q_uid', 'qualifier_id']),
        ('landed_events', 50, ['file_name', 'event_version', 'period_id']),
        ('landed_matches', 3, ['match_tz']),
        ('landed_matches', 10, ['competition_code']),
        ('landed_matches', 25, ['g_id', 'match_type', 'match_period', 'season_name']),
        ('landed_matches', 50, ['file_name', 'timing_detail_type', 'timing_type']),
        ('landed_matches', 100, ['timestamp_accuracy_type', 'competition_name']),
        ('landed_matches', 200, ['venue', 'city', 'round_type', 'leg', 'additional_info']),
        ('landed_teams', 25, ['t_id']),
        ('landed_teams', 50, ['file_name']),
        ('landed_players', 2, ['country_iso']),
        ('landed_players', 10, ['symid']),
        ('landed_players', 25, ['p_id', 'deceased', 'jersey_num', 'preferred_foot', 'season_name', 't_id',
                                'region_name']),
        ('landed_players', 50, ['file_name', 'first_name', 'middle_name', 'last_name', 'known_name', 'birth_place',
                                'real_position', 'real_position_side', 'short_club_name']),
        ('landed_players', 100, ['first_nationality', 'player_country', 'official_club_name', 'country'])
    ) AS listed (landed_table, max_length, fields)
)
SELECT DISTINCT landed_table, delivery_id, row_no, name AS field_name, max_length,
       length(value)::INTEGER AS actual_length
FROM cells JOIN limits USING (landed_table, name)
WHERE length(value) > max_length
