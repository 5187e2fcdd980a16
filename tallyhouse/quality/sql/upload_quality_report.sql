-- uses: landed_faults
WITH sizes AS (
    SELECT upload_id, count(*) AS row_count FROM landing_rows GROUP BY upload_id
),
faulty AS (
    SELECT upload_id, count(DISTINCT line_no) AS lines FROM landed_faults GROUP BY upload_id
),
commonest AS (
    SELECT upload_id, column_name || ':' || reason AS commonest_fault
    FROM landed_faults
    GROUP BY upload_id, commonest_fault
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, commonest_fault) = 1
),
rated AS (
    SELECT *, coalesce(lines, 0) AS faulty_rows, sum(lines) OVER () / sum(row_count) OVER () AS usual_share
    FROM sizes LEFT JOIN faulty USING (upload_id) LEFT JOIN commonest USING (upload_id)
)
SELECT upload_id, object_key, row_count, faulty_rows, faulty_rows / row_count AS faulty_share, commonest_fault,
       coalesce(faulty_share >= 2 * usual_share
                AND faulty_rows - row_count * usual_share >= 5 * sqrt(row_count * usual_share * (1 - usual_share))
                AND faulty_rows >= 5, false) AS suspect
FROM rated LEFT JOIN uploads USING (upload_id)
