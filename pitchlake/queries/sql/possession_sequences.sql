WITH actions AS (
    SELECT *, row_number() OVER play = 1 OR lag(team_id) OVER play <> team_id
              OR lag(type_id) OVER play IN ('8', '9', '10')
              OR epoch_us(event_time) - lag(epoch_us(event_time)) OVER play > 20000000 AS starts
    FROM current_events
    WHERE type_id IN ('1', '2', '3', '5', '8', '9', '10', '17')
      AND g_uid IS NOT NULL AND period_id IS NOT NULL AND team_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW play AS (PARTITION BY g_uid, period_id ORDER BY event_time, e_uid)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY g_uid, period_id ORDER BY event_time, e_uid) AS spell
    FROM actions
)
SELECT g_uid, period_id, spell::INTEGER AS sequence_no, team_id,
       first(e_uid ORDER BY event_time, e_uid) AS first_e_uid, min(event_time) AS started_at,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       count(*) AS n_events, count(*) FILTER (type_id = '1') AS n_passes,
       first(x ORDER BY event_time, e_uid) AS start_x, last(x ORDER BY event_time, e_uid) AS end_x,
       last(type_id ORDER BY event_time, e_uid) IN ('8', '9', '10') AS ends_in_shot
FROM numbered
GROUP BY g_uid, period_id, spell, team_id
