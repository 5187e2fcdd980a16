-- uses: ever_held
WITH sendings AS (
    SELECT uuid, turn, upload_id, count(*) AS row_count, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS revenue,
           coalesce(upload_day BETWEEN DATE '2025-02-01' AND DATE '2025-02-28', false) AS withdrawn
    FROM ever_held
    WHERE uuid IS NOT NULL
    GROUP BY uuid, turn, upload_id, upload_day
),
last_sent AS (SELECT * FROM sendings QUALIFY turn = max(turn) OVER (PARTITION BY uuid)),
last_remaining AS (SELECT * FROM sendings WHERE NOT withdrawn QUALIFY turn = max(turn) OVER (PARTITION BY uuid))
SELECT uuid, s.upload_id AS withdrawn_upload_id, s.row_count AS rows_removed,
       CASE WHEN r.turn > 0 THEN 'delivery' WHEN r.turn = 0 THEN 'warehouse' ELSE 'nothing' END AS restored_from,
       r.upload_id AS restored_upload_id, coalesce(r.row_count, 0) AS rows_restored, r.revenue AS restored_revenue
FROM last_sent s LEFT JOIN last_remaining r USING (uuid)
WHERE s.withdrawn
