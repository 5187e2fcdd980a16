-- uses: dated_orders
WITH monthly AS (
    SELECT region, CAST(date_trunc('month', order_day) AS DATE) AS order_month,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
           CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
           CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           count(*) AS order_count
    FROM dated_orders
    WHERE order_day IS NOT NULL
    GROUP BY region, order_month
)
SELECT m.*,
       max(e.total_revenue) FILTER (date_diff('month', e.order_month, m.order_month) = 1) AS previous_month_revenue,
       max(e.total_revenue) FILTER (date_diff('month', e.order_month, m.order_month) = 12) AS previous_year_revenue,
       CAST(sum(e.total_revenue) FILTER (year(e.order_month) = year(m.order_month)) AS DECIMAL(18, 2))
           AS year_to_date_revenue
FROM monthly m JOIN monthly e ON e.region IS NOT DISTINCT FROM m.region AND e.order_month <= m.order_month
GROUP BY ALL
