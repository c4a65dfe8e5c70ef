WITH steps AS (
    SELECT *, row_number() OVER w > 1 AND person IS DISTINCT FROM lag(person) OVER w AS changed
    FROM player_editions WINDOW w AS (PARTITION BY p_id ORDER BY delivery_id)
)
SELECT p_id, unnest(last(person ORDER BY delivery_id)), min(delivery_id) AS inserted_by,
       max(delivery_id) FILTER (changed) AS updated_by, count(*) FILTER (changed) AS n_updates
FROM steps
GROUP BY p_id
