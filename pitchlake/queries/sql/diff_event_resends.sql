WITH editions AS (
    SELECT * FROM landed_events WHERE e_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e_uid, delivery_id ORDER BY row_no DESC) = 1
), carried AS (
    SELECT * FROM landed_events WHERE q_uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e_uid, delivery_id, q_uid ORDER BY row_no DESC) = 1
), contents AS (
    SELECT e_uid, delivery_id, list(q_uid) AS uids, list(to_json([q_uid, qualifier_id, q_value])::VARCHAR) AS items
    FROM carried GROUP BY ALL
), numbered AS (
    SELECT editions.*, coalesce(uids, []) AS uids, coalesce(items, []) AS items,
           row_number() OVER (PARTITION BY e_uid ORDER BY delivery_id) AS edition_no
    FROM editions LEFT JOIN contents USING (e_uid, delivery_id)
)
SELECT * FROM (
    SELECT n.e_uid, n.delivery_id, o.delivery_id AS previous_delivery,
           concat_ws(',', CASE WHEN n.event_id IS DISTINCT FROM o.event_id THEN 'event_id' END,
                          CASE WHEN n.event_min IS DISTINCT FROM o.event_min THEN 'event_min' END,
                          CASE WHEN n.event_sec IS DISTINCT FROM o.event_sec THEN 'event_sec' END,
                          CASE WHEN n.event_version IS DISTINCT FROM o.event_version THEN 'event_version' END,
                          CASE WHEN n.g_uid IS DISTINCT FROM o.g_uid THEN 'g_uid' END,
                          CASE WHEN n.outcome IS DISTINCT FROM o.outcome THEN 'outcome' END,
                          CASE WHEN n.period_id IS DISTINCT FROM o.period_id THEN 'period_id' END,
                          CASE WHEN n.player_id IS DISTINCT FROM o.player_id THEN 'player_id' END,
                          CASE WHEN n.team_id IS DISTINCT FROM o.team_id THEN 'team_id' END,
                          CASE WHEN n.type_id IS DISTINCT FROM o.type_id THEN 'type_id' END,
                          CASE WHEN n.x IS DISTINCT FROM o.x THEN 'x' END,
                          CASE WHEN n.y IS DISTINCT FROM o.y THEN 'y' END) AS changed_fields,
           len(n.uids) - len(list_intersect(n.uids, o.uids)) AS n_added,
           len(o.uids) - len(list_intersect(n.uids, o.uids)) AS n_dropped,
           len(list_intersect(n.uids, o.uids)) - len(list_intersect(n.items, o.items)) AS n_changed
    FROM numbered n JOIN numbered o ON o.e_uid = n.e_uid AND o.edition_no = n.edition_no - 1)
WHERE changed_fields <> '' OR n_added + n_dropped + n_changed > 0
