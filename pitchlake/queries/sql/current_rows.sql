-- Definitions that every statement in this folder may use. It is put in front of each.
WITH current_events AS (
    SELECT * FROM landed_events WHERE e_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e_uid ORDER BY delivery_id DESC, row_no DESC) = 1
), last_qualifier_rows AS (
    SELECT * FROM landed_events WHERE q_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q_uid ORDER BY delivery_id DESC, row_no DESC) = 1
), current_qualifiers AS (
    SELECT q.* FROM last_qualifier_rows q JOIN current_events e USING (e_uid, delivery_id)
), event_qualifiers AS (
    SELECT e_uid, qualifier_id, q_value,
           CASE WHEN regexp_full_match(q_value, '-?[0-9]{1,11}(\.[0-9]+)?')
                THEN TRY_CAST(q_value AS DECIMAL(18, 6)) END AS q_number
    FROM current_qualifiers
    QUALIFY row_number() OVER (PARTITION BY e_uid, qualifier_id ORDER BY row_no DESC) = 1
), current_matches AS (
    SELECT * FROM landed_matches WHERE g_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g_id ORDER BY delivery_id DESC, row_no DESC) = 1
), current_players AS (
    SELECT * FROM landed_players
    QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY delivery_id DESC, row_no DESC) = 1
), current_teams AS (
    SELECT * FROM landed_teams WHERE t_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t_id ORDER BY delivery_id DESC, row_no DESC) = 1
), player_editions AS (
    SELECT *, struct_pack(first_name, middle_name, last_name, known_name, birth_date, birth_place,
                          first_nationality, player_country, deceased) AS person
    FROM landed_players
    QUALIFY row_number() OVER (PARTITION BY p_id, delivery_id ORDER BY row_no DESC) = 1
), finished_matches AS (
    SELECT * FROM current_matches WHERE match_period = 'FullTime' AND home <> away
), team_results AS (
    SELECT *, CASE match_winner WHEN t_id THEN 'W' WHEN opponent THEN 'L' ELSE 'D' END AS match_result
    FROM (SELECT *, home AS t_id, away AS opponent FROM finished_matches
          UNION ALL SELECT *, away, home FROM finished_matches)
), sent_codes AS (
    SELECT s.code_type, s.sent, c.code_id, c.code_label
    FROM (SELECT 'event_type' AS code_type, type_id AS sent FROM landed_events
          UNION SELECT 'qualifier_type', qualifier_id FROM landed_events) s
    JOIN feed_codes c ON c.code_type = s.code_type AND c.source_id = TRY_CAST(s.sent AS INTEGER)
    WHERE regexp_full_match(s.sent, '-?[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY s.code_type, s.sent ORDER BY c.code_id) = 1
), supplied AS (
    SELECT dim_name, src_uid, min(delivery_id) AS first_delivery, min(landed_at) AS supplied_at
    FROM (SELECT 'team' AS dim_name, t_id AS src_uid, delivery_id, landed_at FROM landed_teams
          UNION ALL SELECT 'team', t_id, delivery_id, landed_at FROM landed_players
          UNION ALL SELECT 'player', p_id, delivery_id, landed_at FROM landed_players
          UNION ALL SELECT 'match', g_id, delivery_id, landed_at FROM landed_matches)
    WHERE src_uid IS NOT NULL
    GROUP BY ALL
), landed_keys AS (
    SELECT 'landed_events' AS landed_table, 'events' AS feed, delivery_id, row_no, e_uid AS uid FROM landed_events
    UNION SELECT 'landed_matches', 'results', delivery_id, row_no, g_id FROM landed_matches
    UNION SELECT 'landed_teams', 'results', delivery_id, row_no, t_id FROM landed_teams
    UNION SELECT 'landed_players', 'squads', delivery_id, row_no, p_id FROM landed_players
), delivery_states AS (
    SELECT delivery_id, run_status AS delivery_state FROM run_log
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY audit_id DESC, logged_at DESC, entry_id DESC) = 1
), pass_links AS (
    SELECT team_id, g_uid, player_id AS passer, lead(player_id) OVER play AS receiver,
           lead(type_id) OVER play AS next_type
    FROM current_events
    WHERE g_uid IS NOT NULL AND period_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW play AS (PARTITION BY g_uid, period_id ORDER BY event_time, e_uid)
    QUALIFY type_id = '1' AND outcome = 1 AND lead(team_id) OVER play = team_id AND receiver <> passer
)
