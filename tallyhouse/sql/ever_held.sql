-- The warehouse's rows as turn 0, and the loadable rows of every delivery.
-- uses: typed_landing, deliveries
SELECT * EXCLUDE (over_wide) FROM typed_landing JOIN deliveries USING (upload_id) WHERE NOT over_wide
UNION ALL BY NAME
SELECT *, 0 AS turn FROM warehouse_orders
