-- uses: ever_held, old_totals
WITH batches AS (
    SELECT *, coalesce(date_trunc('month', upload_day), DATE '0001-01-01') AS batch FROM ever_held
),
states AS (
    SELECT runs.run, batches.*
    FROM (SELECT DISTINCT batch AS run FROM batches WHERE turn > 0) runs
    JOIN batches ON batch <= run
    QUALIFY uuid IS NULL OR batch = max(batch) OVER (PARTITION BY run, uuid)
),
staged AS (
    SELECT run, CASE WHEN grouping(region) = 0 THEN 'region' ELSE 'country_item' END AS rollup_name,
           region, country, item_type,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
           CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
           CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
           CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           count(*) AS order_count
    FROM states
    GROUP BY GROUPING SETS ((run, region), (run, country, item_type))
)
SELECT * EXCLUDE (run)
FROM (SELECT * FROM staged UNION ALL SELECT DATE '0001-01-01', * FROM old_totals)
QUALIFY coalesce(region, country || item_type) IS NULL
     OR run = max(run) OVER (PARTITION BY rollup_name, region, country, item_type)
