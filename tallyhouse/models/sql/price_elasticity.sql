SELECT item_type, sales_channel, count(*) AS order_count,
       CASE WHEN count(DISTINCT units_sold) = 1 THEN 0
            ELSE regr_slope(ln(units_sold), ln(unit_price)) END AS elasticity,
       regr_intercept(ln(units_sold), ln(unit_price)) AS intercept,
       CASE WHEN count(DISTINCT units_sold) > 1 THEN corr(ln(units_sold), ln(unit_price)) ** 2 END AS r_squared
FROM warehouse_orders
WHERE units_sold > 0 AND unit_price > 0
GROUP BY item_type, sales_channel
HAVING count(DISTINCT unit_price) > 1
