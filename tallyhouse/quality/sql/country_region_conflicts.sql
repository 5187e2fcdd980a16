WITH pairs AS (
    SELECT country, region, count(*) AS order_count, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
    FROM warehouse_orders
    GROUP BY country, region
),
usual AS (
    SELECT country, first(region ORDER BY order_count DESC, region) AS usual_region
    FROM pairs
    WHERE region IS NOT NULL
    GROUP BY country
)
SELECT country, region, usual_region, order_count, total_revenue, country_share
FROM pairs JOIN usual USING (country)
WHERE region IS DISTINCT FROM usual_region
