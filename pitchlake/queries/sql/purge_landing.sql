SELECT landed_table, delivery_id, delivery_state, count(*) AS n_before,
       count(*) FILTER (coalesce(delivery_state NOT IN ('success', 'fail'), true)) AS n_after
FROM landed_keys LEFT JOIN delivery_states USING (delivery_id)
GROUP BY ALL
