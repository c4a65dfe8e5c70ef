WITH used AS (
    SELECT e_uid, g_uid, team_id, player_id, type_id, event_min FROM current_events
    WHERE g_uid IS NOT NULL AND team_id IS NOT NULL
), starters AS (
    SELECT DISTINCT g_uid, team_id, unnest(string_split(replace(q_value, ' ', ''), ',')[1:11]) AS player_id, 0 AS began
    FROM used JOIN event_qualifiers USING (e_uid) WHERE qualifier_id = '11'
), substitutes AS (
    SELECT g_uid, team_id, player_id, min(event_min) AS came_on FROM used WHERE type_id = '14' GROUP BY ALL
), exits AS (
    SELECT g_uid, team_id, player_id, min(event_min) AS went_off FROM used
    WHERE type_id = '13' OR (type_id = '12' AND e_uid IN (
        SELECT e_uid FROM event_qualifiers WHERE qualifier_id = '10' AND q_value = 'red'))
    GROUP BY ALL
), ends AS (
    SELECT g_uid, max(event_min) AS match_end FROM used GROUP BY ALL
)
SELECT g_uid, team_id, player_id, began IS NOT NULL AS started, coalesce(began, came_on) AS minute_on,
       coalesce(went_off, match_end) AS minute_off,
       CASE WHEN minute_off IS NOT NULL THEN greatest(minute_off - minute_on, 0) END AS minutes_on_pitch
FROM starters FULL JOIN substitutes USING (g_uid, team_id, player_id)
LEFT JOIN exits USING (g_uid, team_id, player_id)
LEFT JOIN ends USING (g_uid)
WHERE player_id <> '' AND coalesce(began, came_on) IS NOT NULL
