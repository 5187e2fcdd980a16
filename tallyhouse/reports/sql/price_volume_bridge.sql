-- uses: dated_orders
WITH yearly AS (
    SELECT country, item_type, CAST(year(order_day) AS INT) AS order_year, CAST(sum(units_sold) AS BIGINT) AS units,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS revenue
    FROM dated_orders
    WHERE order_day IS NOT NULL AND units_sold IS NOT NULL AND total_revenue IS NOT NULL
    GROUP BY ALL
    HAVING sum(units_sold) > 0
)
SELECT y.country, y.item_type, y.order_year, y.units, p.units AS previous_units,
       y.revenue, p.revenue AS previous_revenue,
       CAST((y.units - p.units) * p.revenue AS DOUBLE) / p.units AS volume_effect,
       CAST(y.revenue * p.units - p.revenue * y.units AS DOUBLE) / p.units AS price_effect
FROM yearly y
JOIN yearly p ON p.country IS NOT DISTINCT FROM y.country AND p.item_type IS NOT DISTINCT FROM y.item_type
             AND p.order_year = y.order_year - 1
