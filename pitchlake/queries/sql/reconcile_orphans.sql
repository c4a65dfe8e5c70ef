WITH entries AS (
    SELECT e.event_key, l.ref_column, k.dim_key AS target,
           CASE l.ref_column WHEN 'team_id' THEN team_key WHEN 'player_id' THEN player_key ELSE match_key END AS held
    FROM orphan_ledger l
    JOIN stored_events e ON e.e_uid = l.pk_value
    LEFT JOIN stored_keys k ON k.src_uid = l.raw_value AND k.dim_name || '_id' = l.ref_column
    WHERE l.ref_table = 'event' AND l.ref_column IN ('team_id', 'player_id', 'match_id')
)
SELECT e.event_key, e.e_uid,
       coalesce(e.team_key, max(target) FILTER (ref_column = 'team_id')) AS team_key,
       coalesce(e.player_key, max(target) FILTER (ref_column = 'player_id')) AS player_key,
       coalesce(e.match_key, max(target) FILTER (ref_column = 'match_id')) AS match_key,
       count(target) FILTER (held IS NULL) AS n_repaired,
       count(*) FILTER (coalesce(held, target) = target) AS n_retired,
       count(ref_column) - n_retired AS n_open
FROM stored_events e LEFT JOIN entries USING (event_key)
GROUP BY e.event_key, e.e_uid, e.team_key, e.player_key, e.match_key
