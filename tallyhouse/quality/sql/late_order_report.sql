-- uses: ever_held, known_dates
SELECT CAST(date_trunc('month', upload_day) AS DATE) AS upload_month,
       CAST(date_trunc('month', known_day) AS DATE) AS order_month,
       count(*) AS row_count,
       count(*) FILTER (upload_day - known_day > 30) AS late_rows,
       CAST(max(upload_day - known_day) AS INT) AS max_lag_days,
       CAST(sum(total_revenue) FILTER (upload_day - known_day > 30) AS DECIMAL(18, 2)) AS late_revenue
FROM ever_held LEFT JOIN known_dates ON text = order_date
WHERE turn > 0
GROUP BY upload_month, order_month
