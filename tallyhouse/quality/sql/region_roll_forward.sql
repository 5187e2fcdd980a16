-- uses: upserted_orders
SELECT region,
       CAST(coalesce(sum(amount) FILTER (cause = 'opening'), 0) AS DECIMAL(18, 2)) AS opening,
       CAST(coalesce(sum(amount) FILTER (cause = 'new'), 0) AS DECIMAL(18, 2)) AS new_orders,
       CAST(coalesce(sum(amount) FILTER (cause = 'keyless'), 0) AS DECIMAL(18, 2)) AS keyless_orders,
       CAST(coalesce(sum(amount) FILTER (cause = 'stays'), 0) AS DECIMAL(18, 2)) AS corrections,
       CAST(coalesce(sum(amount) FILTER (cause = 'comes'), 0) AS DECIMAL(18, 2)) AS moved_in,
       CAST(coalesce(sum(amount) FILTER (cause = 'goes'), 0) AS DECIMAL(18, 2)) AS moved_out,
       CAST(coalesce(sum(amount) FILTER (cause = 'closing'), 0) AS DECIMAL(18, 2)) AS closing
FROM (
    SELECT region, 'opening' AS cause, total_revenue AS amount FROM warehouse_orders
    UNION ALL
    SELECT region, 'closing', total_revenue FROM upserted_orders
    UNION ALL
    SELECT region,
           CASE WHEN uuid IS NULL THEN 'keyless'
                WHEN NOT EXISTS (FROM warehouse_orders w WHERE w.uuid = s.uuid) THEN 'new'
                WHEN EXISTS (FROM warehouse_orders w WHERE w.uuid = s.uuid AND w.region IS NOT DISTINCT FROM s.region)
                    THEN 'stays'
                ELSE 'comes' END,
           total_revenue
    FROM staged_orders s
    UNION ALL
    SELECT region,
           CASE WHEN EXISTS (FROM staged_orders s WHERE w.uuid = s.uuid AND w.region IS NOT DISTINCT FROM s.region)
                THEN 'stays' ELSE 'goes' END,
           -total_revenue
    FROM warehouse_orders w
    WHERE uuid IN (SELECT uuid FROM staged_orders)
)
GROUP BY region
