WITH spells AS (
    SELECT 'p' || player_id AS p_id, 't' || team_id AS t_id, TRY_CAST(season_id AS INTEGER) AS season_id,
           count(*) AS n_events, count(DISTINCT g_uid) AS n_matches
    FROM current_events e
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND regexp_full_match(e.season_id, '-?[0-9]{1,9}')
    GROUP BY ALL
)
SELECT p_id, t_id, season_id,
       CASE WHEN p_id NOT IN (SELECT p_id FROM landed_players) THEN 'unknown_player'
            WHEN EXISTS (SELECT 1 FROM landed_players l
                         WHERE l.p_id = s.p_id AND l.season_id = s.season_id AND l.t_id <> s.t_id) THEN 'other_team'
            ELSE 'no_squad' END AS reason,
       n_events, n_matches
FROM spells s ANTI JOIN landed_players USING (p_id, t_id, season_id)
