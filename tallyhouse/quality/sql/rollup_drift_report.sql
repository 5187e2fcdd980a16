WITH fresh AS (
    SELECT country, item_type, count(*) AS orders, sum(total_revenue) AS revenue,
           [sum(total_revenue), sum(total_cost), sum(total_profit), CAST(sum(units_sold) AS BIGINT), count(*)]
               AS measures
    FROM warehouse_orders
    GROUP BY country, item_type
),
stored AS (
    SELECT country, item_type, count(*) AS copies, sum(total_revenue) AS revenue,
           first([total_revenue, total_cost, total_profit, total_units_sold, order_count]) AS measures
    FROM old_country_item_totals
    GROUP BY country, item_type
)
SELECT coalesce(s.country, f.country) AS country, coalesce(s.item_type, f.item_type) AS item_type,
       CASE WHEN copies IS NULL THEN 'missing' WHEN orders IS NULL THEN 'stale' WHEN copies > 1 THEN 'repeated'
            WHEN s.measures IS DISTINCT FROM f.measures THEN 'differs' ELSE 'ok' END AS status,
       coalesce(copies, 0) AS stored_rows, coalesce(orders, 0) AS fresh_orders,
       CAST(s.revenue AS DECIMAL(18, 2)) AS stored_revenue, CAST(f.revenue AS DECIMAL(18, 2)) AS fresh_revenue
FROM stored s
FULL JOIN fresh f ON s.country IS NOT DISTINCT FROM f.country AND s.item_type IS NOT DISTINCT FROM f.item_type
