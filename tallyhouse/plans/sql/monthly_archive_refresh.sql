-- uses: upserted_orders, known_dates
SELECT coalesce(strftime(known_day, '%Y-%m'), 'unknown') AS order_month,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'deleted') AS rows_deleted,
       count(*) FILTER (kind = 'added') AS rows_added,
       count(*) FILTER (kind = 'after') AS rows_after,
       CAST(sum(total_revenue) FILTER (kind = 'after') AS DECIMAL(18, 2)) AS revenue_after,
       rows_deleted + rows_added > 0 AS rewritten
FROM (
    SELECT *, 'before' AS kind FROM warehouse_orders
    UNION ALL SELECT *, 'deleted' FROM warehouse_orders SEMI JOIN staged_orders USING (uuid)
    UNION ALL SELECT *, 'added' FROM staged_orders
    UNION ALL SELECT *, 'after' FROM upserted_orders
)
LEFT JOIN known_dates ON text = order_date
GROUP BY order_month
