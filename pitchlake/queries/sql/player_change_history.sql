WITH steps AS (
    SELECT *, person IS DISTINCT FROM lag(person) OVER w AS starts, row_number() OVER w AS step,
           count(*) OVER (PARTITION BY p_id) AS n_steps
    FROM player_editions WINDOW w AS (PARTITION BY p_id ORDER BY delivery_id)
)
SELECT p_id, (row_number() OVER w)::INTEGER AS version_no, person.*, delivery_id AS from_delivery,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       coalesce(lead(step) OVER w, n_steps + 1) - step AS n_deliveries
FROM steps WHERE starts
WINDOW w AS (PARTITION BY p_id ORDER BY delivery_id)
