-- Each version of each order, with the time span in which it was current.
-- uses: ever_held
WITH sendings AS (
    SELECT uuid, turn, upload_id, uploaded_at, count(*) AS row_count,
           CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS revenue,
           list_sort(list((country, item_type, sales_channel, order_priority, order_date, region, ship_date,
                           units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit))) AS content
    FROM ever_held
    WHERE uuid IS NOT NULL
    GROUP BY uuid, turn, upload_id, uploaded_at
),
opening AS (
    SELECT * FROM sendings QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY uuid ORDER BY turn)
)
SELECT uuid, CAST(row_number() OVER in_turn AS INT) AS version_no, upload_id, uploaded_at AS valid_from,
       lead(uploaded_at) OVER in_turn AS valid_to, row_count, revenue AS total_revenue
FROM opening
WINDOW in_turn AS (PARTITION BY uuid ORDER BY turn)
