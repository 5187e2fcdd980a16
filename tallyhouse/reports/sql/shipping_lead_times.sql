-- uses: dated_orders
SELECT region, order_priority, count(*) AS order_count, count(lead_time) AS measured_count, avg(lead_time) AS mean_days,
       list(lead_time ORDER BY lead_time NULLS LAST)[(count(lead_time) + 1) // 2] AS median_days,
       list(lead_time ORDER BY lead_time NULLS LAST)[(95 * count(lead_time) + 99) // 100] AS p95_days,
       max(lead_time) AS max_days
FROM (SELECT *, CASE WHEN ship_day >= order_day THEN CAST(ship_day - order_day AS INT) END AS lead_time
      FROM dated_orders)
GROUP BY region, order_priority
