WITH announced AS (
    SELECT delivery_id, min(sent_at) AS first_sent_at FROM file_notices WHERE delivery_id IS NOT NULL GROUP BY ALL
)
SELECT a.delivery_id, first_sent_at, count(DISTINCT audit_id) AS n_runs,
       CASE WHEN n_runs = 0 THEN 'not_started' WHEN bool_or(run_status = 'fail') THEN 'failed'
            ELSE 'still_running' END AS problem
FROM announced a
LEFT JOIN run_log r ON r.delivery_id = a.delivery_id AND r.logged_at <= first_sent_at + INTERVAL 15 MINUTE
GROUP BY a.delivery_id, first_sent_at
HAVING count(*) FILTER (run_status = 'success') = 0
