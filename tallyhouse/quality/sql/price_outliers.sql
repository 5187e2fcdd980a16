SELECT uuid, country, item_type, unit_price, median_price,
       CASE WHEN unit_price > 5 * median_price THEN 'high'
            WHEN 5 * unit_price < median_price THEN 'low' END AS direction
FROM (SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY country, item_type) AS median_price
      FROM warehouse_orders)
WHERE median_price > 0 AND direction IS NOT NULL
