-- uses: upserted_orders
SELECT *, 'insert' AS change_type, count(*) AS copies
FROM (SELECT * FROM upserted_orders EXCEPT ALL SELECT * FROM warehouse_orders)
GROUP BY ALL
UNION ALL
SELECT *, 'delete', count(*)
FROM (SELECT * FROM warehouse_orders EXCEPT ALL SELECT * FROM upserted_orders)
GROUP BY ALL
