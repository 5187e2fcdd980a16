-- uses: upserted_orders
WITH touched AS (
    SELECT country, item_type, count(*) FILTER (NOT added) AS rows_removed, count(*) FILTER (added) AS rows_added
    FROM (
        SELECT *, false AS added FROM warehouse_orders SEMI JOIN staged_orders USING (uuid)
        UNION ALL
        SELECT *, true FROM staged_orders
    )
    GROUP BY country, item_type
),
fresh AS (
    SELECT country, item_type,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
           CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
           CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           count(*) AS order_count
    FROM upserted_orders
    GROUP BY country, item_type
)
SELECT t.*, total_revenue, total_cost, total_profit, total_units_sold, coalesce(order_count, 0) AS order_count
FROM touched t
LEFT JOIN fresh f ON t.country IS NOT DISTINCT FROM f.country AND t.item_type IS NOT DISTINCT FROM f.item_type
