WITH signed AS (
    SELECT * FROM landed_players WHERE t_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p_id, delivery_id ORDER BY row_no DESC) = 1
), steps AS (
    SELECT *, lag(t_id) OVER w AS from_team, lag(file_timestamp) OVER w AS last_seen_at
    FROM signed WINDOW w AS (PARTITION BY p_id ORDER BY file_timestamp, delivery_id)
)
SELECT p_id, (row_number() OVER (PARTITION BY p_id ORDER BY file_timestamp, delivery_id))::INTEGER AS move_no,
       from_team, t_id AS to_team, last_seen_at, file_timestamp AS first_seen_at, season_id, join_date,
       coalesce(loan_ind = 1, false) AS on_loan
FROM steps WHERE from_team <> t_id
