-- uses: typed_landing, deliveries, ever_held
WITH landed AS (
    SELECT upload_id, turn, count(line_no) AS rows_read, count(*) FILTER (over_wide) AS rows_set_aside,
           count(*) FILTER (NOT over_wide AND uuid IS NULL) AS null_uuid_rows
    FROM deliveries LEFT JOIN typed_landing USING (upload_id)
    GROUP BY upload_id, turn
),
holdings AS (
    SELECT uuid, turn, lag(count(*)) OVER (PARTITION BY uuid ORDER BY turn) AS rows_before
    FROM ever_held
    WHERE uuid IS NOT NULL
    GROUP BY uuid, turn
),
audited AS (
    SELECT landed.*, count(uuid) - count(rows_before) AS new_uuids, count(rows_before) AS replaced_uuids,
           CAST(coalesce(sum(rows_before), 0) AS BIGINT) AS rows_deleted
    FROM landed LEFT JOIN holdings USING (turn)
    GROUP BY ALL
)
SELECT * EXCLUDE (turn),
       CAST((SELECT count(*) FROM warehouse_orders)
            + sum(rows_read - rows_set_aside - rows_deleted) OVER (ORDER BY turn) AS BIGINT) AS target_rows
FROM audited
