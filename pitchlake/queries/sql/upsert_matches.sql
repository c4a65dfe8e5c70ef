WITH teams AS (
    SELECT * FROM supplied WHERE dim_name = 'team'
), offers AS (
    SELECT g_id, delivery_id,
           struct_pack(match_day, match_type, match_period, match_date, match_tz, venue, city, round_type, leg,
                       additional_info, timing_detail_type, timestamp_accuracy_type, timing_type,
                       home := h.src_uid, away := a.src_uid, match_winner := w.src_uid,
                       competition_code := CASE WHEN season_id IS NOT NULL THEN competition_code END,
                       season_id := CASE WHEN competition_code IS NOT NULL THEN season_id END) AS v
    FROM landed_matches m
    LEFT JOIN teams h ON h.src_uid = m.home AND h.first_delivery <= delivery_id
    LEFT JOIN teams a ON a.src_uid = m.away AND a.first_delivery <= delivery_id
    LEFT JOIN teams w ON w.src_uid = m.match_winner AND w.first_delivery <= delivery_id
    WHERE g_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g_id, delivery_id ORDER BY row_no DESC) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AND v IS DISTINCT FROM lag(v) OVER w AS changed
    FROM offers WINDOW w AS (PARTITION BY g_id ORDER BY delivery_id)
)
SELECT g_id, unnest(last(v ORDER BY delivery_id)), min(delivery_id) AS inserted_by,
       max(delivery_id) FILTER (changed) AS updated_by, count(*) FILTER (changed) AS n_updates
FROM steps
GROUP BY g_id
