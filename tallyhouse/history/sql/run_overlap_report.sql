-- uses: notified
SELECT CAST(start AS DATE) AS run_day,
       count(*) AS runs_requested,
       count(*) - count(DISTINCT start) AS repeated_names,
       count(*) FILTER (previous_start > start - INTERVAL 600 SECONDS) AS overlapping_runs,
       max(going) AS peak_runs
FROM (
    SELECT start, lag(start) OVER (ORDER BY start) AS previous_start,
           count(*) OVER (ORDER BY start RANGE INTERVAL 599 SECONDS PRECEDING) AS going
    FROM (
        SELECT date_trunc('second', timezone('UTC', received_at)) AS start
        FROM notified
        WHERE bucket IS NOT NULL AND ends_with(object_key, '.csv')
    )
)
GROUP BY run_day
