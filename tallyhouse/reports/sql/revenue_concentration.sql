WITH placed AS (
    SELECT region, total_revenue AS revenue,
           CAST(10 * (row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC) - 1)
                // count(*) OVER (PARTITION BY region) + 1 AS INT) AS decile
    FROM warehouse_orders
    WHERE total_revenue IS NOT NULL
)
SELECT region, decile, count(*) AS order_count, min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(sum(revenue)) OVER (PARTITION BY region ORDER BY decile) AS DOUBLE)
           / CAST(nullif(sum(sum(revenue)) OVER (PARTITION BY region), 0) AS DOUBLE) AS cumulative_share
FROM placed
GROUP BY region, decile
