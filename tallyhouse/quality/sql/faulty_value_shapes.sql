-- uses: landed_faults
SELECT column_name, reason,
       regexp_replace(regexp_replace(raw_value, '[A-Za-z]+', 'a', 'g'),
                      if(column_name IN ('order_date', 'ship_date'), '[0-9]', '[0-9]+'), '9', 'g') AS shape,
       count(*) AS row_count,
       count(DISTINCT raw_value) AS distinct_values,
       first(raw_value ORDER BY times DESC, raw_value) AS commonest_value
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, reason, raw_value) AS times FROM landed_faults)
GROUP BY column_name, reason, shape
