WITH numbered AS (
    SELECT 'g' || g_uid AS g_id, e_uid,
           CASE WHEN regexp_full_match(event_id, '[0-9]{1,9}') THEN nullif(event_id::INTEGER, 0) END AS event_no
    FROM current_events WHERE g_uid IS NOT NULL
)
SELECT coalesce(m.g_id, e.g_id) AS g_id, m.match_period, count(e_uid) AS n_events,
       coalesce(max(event_no) - count(DISTINCT event_no), 0) AS n_missing,
       CASE WHEN m.g_id IS NULL THEN 'no_match' WHEN n_events = 0 THEN 'no_events'
            WHEN n_missing > 0 THEN 'gaps' ELSE 'complete' END AS coverage
FROM current_matches m FULL JOIN numbered e ON e.g_id = m.g_id
GROUP BY m.g_id, e.g_id, m.match_period
