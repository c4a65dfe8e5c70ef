WITH offers AS (
    SELECT p_id, t_id, season_id, delivery_id,
           struct_pack(on_loan := coalesce(loan_ind = 1, false), join_date, jersey_num, real_position,
                       real_position_side, weight, height, preferred_foot, season_name) AS v
    FROM landed_players WHERE t_id IS NOT NULL AND season_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p_id, t_id, season_id, delivery_id ORDER BY row_no DESC) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AND v IS DISTINCT FROM lag(v) OVER w AS changed
    FROM offers WINDOW w AS (PARTITION BY p_id, t_id, season_id ORDER BY delivery_id)
)
SELECT p_id, t_id, season_id, unnest(last(v ORDER BY delivery_id)), min(delivery_id) AS inserted_by,
       max(delivery_id) FILTER (changed) AS updated_by, count(*) FILTER (changed) AS n_updates
FROM steps
GROUP BY p_id, t_id, season_id
