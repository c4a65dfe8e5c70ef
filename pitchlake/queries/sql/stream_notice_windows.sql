SELECT sent_at::DATE::TIMESTAMP AS window_start,
       coalesce(nullif(regexp_extract(file_path, '(?:^|/)(events|results|squads)-[^/]*\.xml$', 1), ''),
                'other') AS feed,
       count(DISTINCT notice_id) AS n_notices, count(DISTINCT delivery_id) AS n_deliveries,
       max(sent_at) AS last_sent_at
FROM file_notices
GROUP BY ALL
