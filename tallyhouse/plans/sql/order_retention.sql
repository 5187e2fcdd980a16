-- uses: known_dates
SELECT * EXCLUDE (expired),
       if(if(uuid IS NULL, expired, bool_and(expired) OVER (PARTITION BY uuid)), 'cold', 'live') AS stored_in
FROM (
    SELECT orders.*, coalesce(known_day < DATE '2023-01-01', false) AS expired
    FROM warehouse_orders AS orders LEFT JOIN known_dates ON text = order_date
)
