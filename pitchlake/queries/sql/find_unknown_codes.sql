SELECT code_type, sent AS raw_id, if(regexp_full_match(sent, '-?[0-9]{1,9}'), 'unlisted', 'not_integer') AS reason,
       count(*) AS n_rows, count(DISTINCT g_uid) AS n_matches, max(delivery_id) AS last_delivery
FROM (SELECT 'event_type' AS code_type, type_id AS sent, g_uid, delivery_id FROM current_events
      UNION ALL
      SELECT 'qualifier_type', q.qualifier_id, e.g_uid, q.delivery_id
      FROM current_qualifiers q JOIN current_events e USING (e_uid)) uses
ANTI JOIN sent_codes USING (code_type, sent)
WHERE sent IS NOT NULL GROUP BY code_type, sent
