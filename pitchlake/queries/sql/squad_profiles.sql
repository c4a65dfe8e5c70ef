WITH memberships AS (
    SELECT * FROM landed_players WHERE t_id IS NOT NULL AND season_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p_id, t_id, season_id ORDER BY delivery_id DESC, row_no DESC) = 1
)
SELECT t_id, season_id, count(*) AS n_players, count(*) FILTER (loan_ind = 1) AS n_on_loan,
       count(*) FILTER (player_country <> country) AS n_foreign, count(DISTINCT player_country) AS n_countries,
       avg(height) AS mean_height, median((season_id - year(birth_date))::DOUBLE) AS median_age
FROM memberships
GROUP BY t_id, season_id
