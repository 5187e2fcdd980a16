-- One row per entry of each valid payload's Records list.
SELECT notice_id, received_at, CAST(record_no AS INT) AS record_no,
       entry ->> '$.s3.bucket.name' AS bucket,
       entry ->> '$.s3.object.key' AS object_key,
       entry ->> '$.s3.object.sequencer' AS sequencer
FROM (
    SELECT notice_id, received_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS record_no
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]') AS entries
        FROM upload_notices
    )
)
