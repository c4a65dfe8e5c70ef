WITH used AS (
    SELECT 'stored_events' AS child_table, event_key AS row_key,
           unnest(['type_key', 'team_key', 'player_key', 'match_key']) AS key_column,
           unnest([type_key, team_key, player_key, match_key]) AS missing_key
    FROM stored_events
    UNION ALL
    SELECT 'stored_qualifiers', qualifier_key, unnest(['code_key', 'event_key']), unnest([code_key, event_key])
    FROM stored_qualifiers
), present AS (
    SELECT unnest(['type_key', 'code_key']) AS key_column, code_id AS missing_key FROM feed_codes
    UNION ALL SELECT dim_name || '_key', dim_key FROM stored_keys WHERE dim_name IN ('team', 'player', 'match')
    UNION ALL SELECT 'event_key', event_key FROM stored_events
)
SELECT * FROM used ANTI JOIN present USING (key_column, missing_key) WHERE missing_key IS NOT NULL
