-- The warehouse's orders with their dates read; null where unknown.
-- uses: known_dates
SELECT w.*, ordered.known_day AS order_day, shipped.known_day AS ship_day
FROM warehouse_orders w
LEFT JOIN known_dates ordered ON ordered.text = w.order_date
LEFT JOIN known_dates shipped ON shipped.text = w.ship_date
