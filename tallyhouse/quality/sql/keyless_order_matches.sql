-- uses: typed_landing
WITH keyless AS (SELECT * FROM typed_landing WHERE coalesce(uuid, 0) = 0),
compared AS (
    SELECT upload_id, line_no, o.uuid,
           list_sum([
               k.country IS DISTINCT FROM o.country, k.item_type IS DISTINCT FROM o.item_type,
               k.sales_channel IS DISTINCT FROM o.sales_channel, k.order_priority IS DISTINCT FROM o.order_priority,
               k.order_date IS DISTINCT FROM o.order_date, k.region IS DISTINCT FROM o.region,
               k.ship_date IS DISTINCT FROM o.ship_date, k.units_sold IS DISTINCT FROM o.units_sold,
               k.unit_price IS DISTINCT FROM o.unit_price, k.unit_cost IS DISTINCT FROM o.unit_cost,
               k.total_revenue IS DISTINCT FROM o.total_revenue, k.total_cost IS DISTINCT FROM o.total_cost,
               k.total_profit IS DISTINCT FROM o.total_profit
           ]) AS differing
    FROM keyless AS k, warehouse_orders AS o
    WHERE o.uuid <> 0
)
SELECT upload_id, line_no, count(DISTINCT near.uuid) AS candidate_orders,
       first(near.uuid ORDER BY differing, near.uuid) AS matched_uuid, CAST(min(differing) AS INT) AS differing_fields
FROM keyless LEFT JOIN (SELECT * FROM compared WHERE differing <= 1) AS near USING (upload_id, line_no)
GROUP BY upload_id, line_no
