WITH mentions AS (
    SELECT 'event' AS entity, e_uid AS src_uid, delivery_id, row_no, file_timestamp FROM landed_events
    UNION ALL SELECT 'match', g_id, delivery_id, row_no, file_timestamp FROM landed_matches
    UNION ALL SELECT 'player', p_id, delivery_id, row_no, file_timestamp FROM landed_players
)
SELECT entity, src_uid, delivery_id, file_timestamp, first_value(file_timestamp) OVER by_age AS newest_timestamp,
       first_value(delivery_id) OVER by_age AS newest_delivery
FROM mentions WHERE src_uid IS NOT NULL
WINDOW by_age AS (PARTITION BY entity, src_uid ORDER BY file_timestamp DESC NULLS LAST, delivery_id DESC)
QUALIFY row_number() OVER (PARTITION BY entity, src_uid ORDER BY delivery_id DESC, row_no DESC) = 1
    AND file_timestamp < newest_timestamp
