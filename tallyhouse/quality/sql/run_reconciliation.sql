-- A sound run balances everywhere, except in rollup targets that keep stale or null-key groups.
-- uses: loadable, loaded_orders, old_totals
WITH batch AS (
    SELECT count(*) AS n, sum(units_sold) AS units, sum(total_revenue) AS revenue FROM loadable
),
whole AS (
    SELECT count(*) AS n, sum(units_sold) AS units, sum(total_revenue) AS revenue FROM loaded_orders
),
left_over AS (
    SELECT rollup_name, sum(order_count) AS n, sum(total_units_sold) AS units, sum(total_revenue) AS revenue
    FROM old_totals ANTI JOIN loaded_orders a USING (region) ANTI JOIN loaded_orders b USING (country, item_type)
    GROUP BY rollup_name
),
expected AS (
    SELECT 'stage_sales' AS table_name, * FROM batch
    UNION ALL
    SELECT unnest(['target_sales', 'stage_sales_by_region', 'target_sales_by_region',
                   'stage_sales_by_country_item', 'target_sales_by_country_item']), *
    FROM whole
)
SELECT table_name,
       expected.n AS expected_rows,
       CAST(expected_rows + coalesce(left_over.n, 0) AS BIGINT) AS actual_rows,
       CAST(coalesce(expected.units, 0) AS BIGINT) AS expected_units,
       CAST(expected_units + coalesce(left_over.units, 0) AS BIGINT) AS actual_units,
       CAST(coalesce(expected.revenue, 0) AS DECIMAL(18, 2)) AS expected_revenue,
       CAST(expected_revenue + coalesce(left_over.revenue, 0) AS DECIMAL(18, 2)) AS actual_revenue,
       (expected_rows, expected_units, expected_revenue) = (actual_rows, actual_units, actual_revenue) AS balanced
FROM expected LEFT JOIN left_over ON table_name = 'target_sales_by_' || rollup_name
