-- uses: deliveries, ever_held
SELECT as_of_day, region,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(coalesce(sum(total_profit), 0) AS DECIMAL(18, 2)) AS total_profit,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units_sold,
       count(*) AS order_count
FROM (
    SELECT as_of_day, region, total_revenue, total_profit, units_sold
    FROM (SELECT DISTINCT upload_day AS as_of_day FROM deliveries)
    JOIN ever_held ON coalesce(upload_day, DATE '0001-01-01') <= as_of_day
    QUALIFY uuid IS NULL OR turn = max(turn) OVER (PARTITION BY as_of_day, uuid)
)
GROUP BY as_of_day, region
