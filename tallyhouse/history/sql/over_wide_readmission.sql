-- The order table as if every row that can be shortened had come that way in the first place.
-- uses: typed_landing, deliveries
WITH trimmed AS (
    SELECT * EXCLUDE (over_wide) REPLACE (
        if(length(country) > 100, nullif(trim(country, ' '), ''), country) AS country,
        if(length(item_type) > 50, nullif(trim(item_type, ' '), ''), item_type) AS item_type,
        if(length(sales_channel) > 20, nullif(trim(sales_channel, ' '), ''), sales_channel) AS sales_channel,
        if(length(region) > 100, nullif(trim(region, ' '), ''), region) AS region,
        CASE WHEN length(order_priority) <= 5 THEN order_priority
             WHEN lower(trim(order_priority, ' ')) IN ('critical', 'high', 'medium', 'low')
             THEN upper(trim(order_priority, ' ')[1])
             ELSE nullif(trim(order_priority, ' '), '') END AS order_priority,
        if(length(order_date) > 20, nullif(regexp_replace(trim(order_date, ' '), day_and_time, '\1'), ''), order_date)
            AS order_date,
        if(length(ship_date) > 20, nullif(regexp_replace(trim(ship_date, ' '), day_and_time, '\1'), ''), ship_date)
            AS ship_date
    )
    FROM (SELECT *, '^([0-9/-]{8,10})[ T][0-9]{1,2}:[0-9]{2}[0-9:.+ APMZ-]*$' AS day_and_time FROM typed_landing)
),
held AS (
    SELECT * FROM trimmed JOIN deliveries USING (upload_id)
    WHERE NOT coalesce(length(country) > 100 OR length(item_type) > 50 OR length(sales_channel) > 20
                       OR length(order_priority) > 5 OR length(order_date) > 20 OR length(region) > 100
                       OR length(ship_date) > 20, false)
    UNION ALL BY NAME
    SELECT *, 0 AS turn FROM warehouse_orders
)
SELECT * EXCLUDE (upload_id, line_no, day_and_time, uploaded_at, upload_day, turn),
       upload_id AS source_upload_id, line_no AS source_line_no
FROM held
QUALIFY uuid IS NULL OR turn = max(turn) OVER (PARTITION BY uuid)
