WITH staged AS (
    SELECT region,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
           CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
           CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           count(*) AS order_count
    FROM warehouse_orders
    GROUP BY region
)
SELECT * FROM old_region_totals ANTI JOIN staged USING (region)
UNION ALL
SELECT * FROM staged
