SELECT *, count(*) AS copies FROM warehouse_orders GROUP BY ALL
