SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY profit DESC, item_type NULLS LAST) AS INT) AS profit_rank,
       item_type, CAST(profit AS DECIMAL(18, 2)) AS total_profit, CAST(revenue AS DECIMAL(18, 2)) AS total_revenue,
       CAST(profit AS DOUBLE) / CAST(nullif(revenue, 0) AS DOUBLE) AS margin
FROM (SELECT country, item_type, sum(total_profit) AS profit, sum(total_revenue) AS revenue
      FROM warehouse_orders GROUP BY ALL)
WHERE profit IS NOT NULL
QUALIFY profit_rank <= 3
