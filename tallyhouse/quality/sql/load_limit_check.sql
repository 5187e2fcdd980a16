-- uses: typed_landing, loadable, known_dates
WITH offences(rule_name, allowed, offending) AS (
    SELECT 'null_uuid', 0.02, count(*) FROM typed_landing WHERE uuid IS NULL
    UNION ALL SELECT 'over_wide', 0.02, count(*) FROM typed_landing WHERE over_wide
    UNION ALL SELECT 'unknown_order_date', 0.1, count(*) FROM typed_landing ANTI JOIN known_dates ON text = order_date
    UNION ALL SELECT 'no_revenue', 0.05, count(*) FROM typed_landing WHERE total_revenue IS NULL
    UNION ALL
    SELECT 'commonest_uuid', 0.05, max(sent) - 1
    FROM (SELECT count(*) AS sent FROM typed_landing WHERE uuid IS NOT NULL GROUP BY uuid)
    UNION ALL
    SELECT 'rows_lost', 0.02, sum(greatest(held - staged, 0))
    FROM (SELECT uuid, count(*) AS staged FROM loadable GROUP BY uuid)
    JOIN (SELECT uuid, count(*) AS held FROM warehouse_orders GROUP BY uuid) USING (uuid)
)
SELECT rule_name, CAST(coalesce(offending, 0) AS BIGINT) AS offending_rows, all_rows,
       if(all_rows = 0, 0, offending_rows / all_rows) AS share,
       CAST(allowed AS DOUBLE) AS max_share,
       share <= max_share AS passed
FROM (
    SELECT *, CASE rule_name WHEN 'rows_lost' THEN (SELECT count(*) FROM warehouse_orders)
                             ELSE (SELECT count(*) FROM landing_rows) END AS all_rows
    FROM offences
)
