WITH offers AS (
    SELECT competition_code, season_id, delivery_id, struct_pack(competition_id, competition_name, season_name) AS v
    FROM landed_matches WHERE competition_code IS NOT NULL AND season_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY competition_code, season_id, delivery_id ORDER BY row_no DESC) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AND v IS DISTINCT FROM lag(v) OVER w AS changed
    FROM offers WINDOW w AS (PARTITION BY competition_code, season_id ORDER BY delivery_id)
)
SELECT competition_code, season_id, unnest(last(v ORDER BY delivery_id)), min(delivery_id) AS inserted_by,
       max(delivery_id) FILTER (changed) AS updated_by, count(*) FILTER (changed) AS n_updates
FROM steps
GROUP BY competition_code, season_id
