SELECT e.e_uid, 'g' || e.g_uid AS g_id, 't' || e.team_id AS t_id, 'p' || e.player_id AS p_id, e.period_id,
       e.event_min, e.event_sec, e.x, e.y, e.outcome, c.code_label AS event_type, t.team_name,
       coalesce(p.known_name, CASE WHEN coalesce(p.first_name, p.last_name) IS NOT NULL
                                   THEN concat_ws(' ', p.first_name, p.last_name) END) AS player_name,
       m.match_date, m.competition_code, m.season_id,
       CASE 't' || e.team_id WHEN m.home THEN 'home' WHEN m.away THEN 'away' END AS side,
       CASE side WHEN 'home' THEN m.away WHEN 'away' THEN m.home END AS opponent,
       (SELECT count(*) FROM current_qualifiers q WHERE q.e_uid = e.e_uid) AS n_qualifiers
FROM current_events e
LEFT JOIN sent_codes c ON c.code_type = 'event_type' AND c.sent = e.type_id
LEFT JOIN current_teams t ON t.t_id = 't' || e.team_id
LEFT JOIN current_players p ON p.p_id = 'p' || e.player_id
LEFT JOIN current_matches m ON m.g_id = 'g' || e.g_uid
