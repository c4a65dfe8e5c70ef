WITH runs AS (
    SELECT *, min(logged_at) OVER (PARTITION BY audit_id) AS began FROM run_log
    QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY logged_at DESC, entry_id DESC) = 1
), attempts AS (
    SELECT *, delivery_id IS NOT NULL AND audit_id > min(audit_id) OVER (PARTITION BY delivery_id) AS is_retry,
           CASE WHEN run_status = 'success' THEN (epoch_us(logged_at) - epoch_us(began)) / 1e6 END AS duration
    FROM runs
)
SELECT began::DATE AS run_day,
       coalesce(nullif(regexp_extract(file_name, '(?s)^(events|results|squads)-.*\.xml$', 1), ''), 'other') AS feed,
       count(*) AS n_runs, count(*) FILTER (run_status = 'success') AS n_success,
       count(*) FILTER (run_status = 'fail') AS n_fail,
       count(*) FILTER (run_status NOT IN ('success', 'fail')) AS n_open, count(*) FILTER (is_retry) AS n_retries,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM attempts
GROUP BY ALL
