WITH model_rows AS (
    SELECT 'code' AS model_table, code_id AS row_key FROM feed_codes
    UNION ALL SELECT 'event', event_key FROM stored_events
    UNION ALL SELECT 'qualifier', qualifier_key FROM stored_qualifiers
    UNION ALL SELECT dim_name, dim_key FROM stored_keys WHERE dim_name IN ('team', 'player', 'match')
    UNION ALL SELECT DISTINCT 'audit', audit_id FROM run_log
)
SELECT model_table, count(row_key) AS n_rows, max(row_key) AS max_key
FROM (SELECT unnest(['country', 'competition', 'team', 'player', 'player_team', 'match', 'event', 'qualifier',
                     'code', 'audit']) AS model_table)
LEFT JOIN model_rows USING (model_table)
GROUP BY ALL
