WITH heads AS (
    SELECT * FROM current_events QUALIFY row_number() OVER (PARTITION BY g_uid ORDER BY delivery_id DESC, row_no DESC) = 1
)
SELECT e.g_uid,
       row_number() OVER (PARTITION BY e.g_uid ORDER BY e.event_time NULLS LAST, e.e_uid, q.row_no)::INTEGER AS row_no,
       'events-' || CASE WHEN e.g_uid IS NULL THEN 'no-match'
                         WHEN regexp_full_match(e.g_uid, '[0-9a-z]{1,32}') THEN e.g_uid
                         ELSE 'x-' || left(sha256(e.g_uid), 32) END || '.xml' AS file_name,
       h.file_timestamp, e.e_uid, e.event_id, e.type_id, e.event_version, e.x, e.y, e.outcome, e.event_min, e.event_sec,
       e.period_id, e.team_id, e.player_id, e.event_time, e.last_modified, q.q_uid, q.qualifier_id, q.q_value,
       h.competition_id, h.competition_name, h.season_id, h.season_name, h.matchday, h.game_date, h.period_1_start,
       h.period_2_start, h.home_team_id, h.home_team_name, h.home_score, h.away_team_id, h.away_team_name, h.away_score
FROM current_events e
JOIN heads h ON h.g_uid IS NOT DISTINCT FROM e.g_uid
LEFT JOIN current_qualifiers q ON q.e_uid = e.e_uid
