-- Both rollup tables as they are before any job.
SELECT 'region' AS rollup_name, region, NULL AS country, NULL AS item_type, * EXCLUDE (region) FROM old_region_totals
UNION ALL
SELECT 'country_item', NULL, * FROM old_country_item_totals
