WITH careers AS (
    SELECT p_id, count(DISTINCT (t_id, season_id)) AS n_memberships,
           last(t_id ORDER BY delivery_id, row_no) AS last_t_id,
           last(season_id ORDER BY delivery_id, row_no) AS last_season_id
    FROM landed_players WHERE t_id IS NOT NULL AND season_id IS NOT NULL
    GROUP BY ALL
)
SELECT p_id, person.*, min(delivery_id) OVER (PARTITION BY p_id) AS first_delivery, delivery_id AS last_delivery,
       coalesce(n_memberships, 0) AS n_memberships, last_t_id, last_season_id
FROM player_editions LEFT JOIN careers USING (p_id)
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY p_id)
