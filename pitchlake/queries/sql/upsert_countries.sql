WITH offers AS (
    SELECT country_name, delivery_id, max(code) AS code
    FROM (SELECT country AS country_name, delivery_id, country_iso AS code FROM landed_players
          UNION ALL SELECT player_country, delivery_id, NULL FROM landed_players
          UNION ALL SELECT first_nationality, delivery_id, NULL FROM landed_players)
    WHERE country_name IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER w > 1 AND code IS NOT NULL
              AND code IS DISTINCT FROM lag(code IGNORE NULLS) OVER w AS changed
    FROM offers WINDOW w AS (PARTITION BY country_name ORDER BY delivery_id)
)
SELECT country_name, arg_max(code, delivery_id) FILTER (code IS NOT NULL) AS country_code,
       min(delivery_id) AS inserted_by, max(delivery_id) FILTER (changed) AS updated_by
FROM steps
GROUP BY ALL
