-- uses: loadable
SELECT table_name, actual_rows, CAST(expected_rows AS BIGINT) AS expected_rows, actual_rows = expected_rows AS ok
FROM (
    SELECT 'target_sales' AS table_name, count(*) AS actual_rows, 899 AS expected_rows FROM loadable
    UNION ALL
    SELECT 'target_sales_by_region', count(*), 7 FROM (SELECT DISTINCT region FROM loadable)
    UNION ALL
    SELECT 'target_sales_by_country_item', count(*), 736 FROM (SELECT DISTINCT country, item_type FROM loadable)
)
