-- uses: dated_orders
WITH daily AS (
    SELECT country, order_day, count(*) AS order_count, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue
    FROM dated_orders
    WHERE order_day IS NOT NULL
    GROUP BY country, order_day
)
SELECT d.*, CAST(sum(e.order_count) AS BIGINT) AS orders_28d,
       CAST(sum(e.total_revenue) AS DECIMAL(18, 2)) AS revenue_28d
FROM daily d
JOIN daily e ON e.country IS NOT DISTINCT FROM d.country AND e.order_day BETWEEN d.order_day - 27 AND d.order_day
GROUP BY ALL
