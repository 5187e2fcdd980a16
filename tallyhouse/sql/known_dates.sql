-- Every date text in use that names a known day.
SELECT text, CAST(try_strptime(text, ['%m/%d/%Y', '%Y-%m-%d']) AS DATE) AS known_day
FROM (
    SELECT order_date AS text FROM warehouse_orders
    UNION SELECT ship_date FROM warehouse_orders
    UNION SELECT order_date FROM staged_orders
    UNION SELECT order_date FROM landing_rows
    UNION SELECT ship_date FROM landing_rows
)
WHERE regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND year(known_day) BETWEEN 1950 AND 2099
