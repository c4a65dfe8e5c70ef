SELECT audit_id, run_status, delivery_id, file_name, file_tms, error_text,
       min(logged_at) FILTER (run_status = 'running') OVER (PARTITION BY audit_id) AS start_tms,
       CASE WHEN run_status IN ('success', 'fail') THEN logged_at END AS end_tms,
       (epoch_us(end_tms) - epoch_us(start_tms)) / 1e6 AS run_seconds
FROM run_log
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY logged_at DESC, entry_id DESC) = 1
