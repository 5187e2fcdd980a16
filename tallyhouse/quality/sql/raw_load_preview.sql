-- uses: loadable
WITH signed AS (
    SELECT *, 1 AS sign FROM loadable
    UNION ALL
    SELECT *, -1 FROM warehouse_orders SEMI JOIN loadable USING (uuid)
),
variants AS (
    SELECT * EXCLUDE (sign), count(*) FILTER (sign > 0) AS added, count(*) FILTER (sign < 0) AS deleted
    FROM signed
    GROUP BY ALL
)
SELECT uuid,
       CASE WHEN uuid IS NULL THEN 'no_key' WHEN sum(deleted) = 0 THEN 'new'
            WHEN bool_and(added = deleted) THEN 'unchanged' ELSE 'changed' END AS status,
       CAST(sum(added) AS BIGINT) AS rows_added, CAST(sum(deleted) AS BIGINT) AS rows_deleted,
       CAST(coalesce(sum(total_revenue * (added - deleted)), 0) AS DECIMAL(18, 2)) AS revenue_change
FROM variants
GROUP BY uuid
