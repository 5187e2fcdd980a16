-- uses: notified
SELECT notice_id, record_no, bucket, object_key, received_at AS triggered_at,
       'sales-' || strftime(timezone('UTC', received_at), '%Y%m%d-%H%M%S') AS run_name
FROM notified
WHERE bucket IS NOT NULL AND ends_with(object_key, '.csv')
