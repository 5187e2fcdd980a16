WITH differing AS (
    SELECT uuid, column_name
    FROM (SELECT uuid, CAST(COLUMNS(* EXCLUDE (uuid)) AS VARCHAR) FROM warehouse_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (uuid))))
    GROUP BY uuid, column_name
    HAVING count(DISTINCT [value]) > 1
),
listed AS (
    SELECT uuid, string_agg(column_name, ',' ORDER BY position) AS names
    FROM differing
    JOIN (SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE warehouse_orders)) USING (column_name)
    GROUP BY uuid
)
SELECT uuid, count(*) AS row_count, count(DISTINCT w) AS distinct_rows, coalesce(names, '') AS differing_columns,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue
FROM warehouse_orders w LEFT JOIN listed USING (uuid)
WHERE uuid IS NOT NULL
GROUP BY uuid, names
HAVING count(*) > 1
