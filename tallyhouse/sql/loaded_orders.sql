-- The order table after the whole landing is upserted as one batch.
-- uses: loadable
SELECT * FROM warehouse_orders ANTI JOIN loadable USING (uuid)
UNION ALL
SELECT * FROM loadable
