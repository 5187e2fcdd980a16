-- uses: dated_orders
WITH usable AS (
    SELECT * FROM dated_orders WHERE order_day IS NOT NULL AND (ship_day IS NULL OR ship_day >= order_day)
),
event_days AS (
    SELECT region, order_day AS backlog_day FROM usable UNION SELECT region, ship_day FROM usable
)
SELECT d.region, backlog_day, count(*) FILTER (order_day = backlog_day) AS opened,
       count(*) FILTER (ship_day = backlog_day) AS shipped,
       count(*) FILTER (ship_day IS NULL OR ship_day > backlog_day) AS open_orders,
       CAST(coalesce(sum(total_revenue) FILTER (ship_day IS NULL OR ship_day > backlog_day), 0) AS DECIMAL(18, 2))
           AS open_revenue
FROM event_days d JOIN usable u ON u.region IS NOT DISTINCT FROM d.region AND order_day <= backlog_day
GROUP BY d.region, backlog_day
