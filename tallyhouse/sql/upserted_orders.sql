-- The order table after the staged batch is upserted.
SELECT * FROM warehouse_orders ANTI JOIN staged_orders USING (uuid)
UNION ALL
SELECT * FROM staged_orders
