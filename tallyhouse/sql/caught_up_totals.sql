-- Both rollups of the order table after every delivery is upserted in turn.
-- uses: caught_up
SELECT CASE WHEN grouping(region) = 0 THEN 'region' ELSE 'country_item' END AS rollup_name,
       region, country, item_type,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CAST(sum(total_profit) AS DECIMAL(18, 2)) AS total_profit,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       count(*) AS order_count
FROM caught_up
GROUP BY GROUPING SETS ((region), (country, item_type))
