WITH announced AS (
    SELECT delivery_id, count(DISTINCT notice_id) AS n_notices, min(sent_at) AS first_sent_at,
           first(file_path ORDER BY sent_at, notice_id) AS file_path
    FROM file_notices WHERE delivery_id IS NOT NULL GROUP BY ALL
), named AS (
    SELECT delivery_id, coalesce(f.file_name, string_split(file_path, '/')[-1]) AS name,
           nullif(regexp_extract(name, '(?s)^(events|results|squads)-.*\.xml$', 1), '') AS feed,
           n_notices, first_sent_at, f.file_name IS NULL AS is_gone
    FROM announced FULL JOIN feed_files f USING (delivery_id)
)
SELECT delivery_id, name AS file_name, feed, coalesce(n_notices, 0) AS n_notices, first_sent_at,
       CASE WHEN is_gone THEN 'gone' WHEN feed IS NULL THEN 'unrouted'
            WHEN first_sent_at IS NULL THEN 'unannounced' ELSE 'load' END AS decision
FROM named
