WITH offers AS (
    SELECT * FROM (
        SELECT t_id, delivery_id, row_no, 0 AS turn, team_name, NULL AS details FROM landed_teams
        UNION ALL
        SELECT t_id, delivery_id, row_no, 1, team_name,
               struct_pack(official_club_name, short_club_name, symid, country, region_name, team_founded)
        FROM landed_players)
    WHERE t_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t_id, delivery_id, turn ORDER BY row_no DESC) = 1
), states AS (
    SELECT t_id, delivery_id, turn, team_name,
           unnest(last_value(details IGNORE NULLS) OVER (PARTITION BY t_id ORDER BY delivery_id, turn))
    FROM offers
), steps AS (
    SELECT t_id, delivery_id, turn,
           struct_pack(team_name, official_club_name, short_club_name, symid, country, region_name, team_founded) AS v,
           row_number() OVER w > 1 AND v IS DISTINCT FROM lag(v) OVER w AS changed
    FROM states WINDOW w AS (PARTITION BY t_id ORDER BY delivery_id, turn)
)
SELECT t_id, unnest(last(v ORDER BY delivery_id, turn)), min(delivery_id) AS inserted_by,
       max(delivery_id) FILTER (changed) AS updated_by, count(*) FILTER (changed) AS n_updates
FROM steps
GROUP BY t_id
