-- uses: dated_orders, grouped_spellings
WITH spellings AS (
    SELECT field, spelling, count(*) AS uses
    FROM warehouse_orders UNPIVOT (spelling FOR field IN (item_type, sales_channel, order_priority, region))
    GROUP BY field, spelling
),
standards AS (
    SELECT field, spelling,
           first(spelling) OVER (PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY uses DESC, spelling) AS name
    FROM spellings
),
respelled AS (
    SELECT o.*, c.standard_country AS new_country, i.name AS new_item, s.name AS new_channel,
           p.name AS new_priority, r.name AS own_region
    FROM dated_orders o
    LEFT JOIN grouped_spellings c ON c.country = o.country
    LEFT JOIN standards i ON i.field = 'item_type' AND i.spelling = o.item_type
    LEFT JOIN standards s ON s.field = 'sales_channel' AND s.spelling = o.sales_channel
    LEFT JOIN standards p ON p.field = 'order_priority' AND p.spelling = o.order_priority
    LEFT JOIN standards r ON r.field = 'region' AND r.spelling = o.region
),
usual AS (
    SELECT new_country, own_region AS usual_region
    FROM respelled
    WHERE own_region IS NOT NULL
    GROUP BY new_country, own_region
    QUALIFY row_number() OVER (PARTITION BY new_country ORDER BY count(*) DESC, own_region) = 1
),
placed AS (
    SELECT *, coalesce(usual_region, own_region) AS new_region FROM respelled LEFT JOIN usual USING (new_country)
)
SELECT uuid, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
       new_country AS country, new_item AS item_type, new_channel AS sales_channel,
       new_priority AS order_priority, new_region AS region, order_day, ship_day,
       concat_ws(',', CASE WHEN new_country IS DISTINCT FROM placed.country THEN 'country' END,
                      CASE WHEN new_item IS DISTINCT FROM placed.item_type THEN 'item_type' END,
                      CASE WHEN new_channel IS DISTINCT FROM placed.sales_channel THEN 'sales_channel' END,
                      CASE WHEN new_priority IS DISTINCT FROM placed.order_priority THEN 'order_priority' END,
                      CASE WHEN new_region IS DISTINCT FROM placed.region THEN 'region' END) AS changed_fields
FROM placed
