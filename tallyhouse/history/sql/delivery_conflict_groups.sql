-- uses: deliveries, ever_held
WITH RECURSIVE holdings AS (
    SELECT DISTINCT upload_id, uuid FROM ever_held WHERE turn > 0
),
conflicts AS (
    SELECT DISTINCT one.upload_id AS one, other.upload_id AS other FROM holdings one JOIN holdings other USING (uuid)
),
reachable(upload_id, origin) AS (
    SELECT upload_id, upload_id FROM deliveries
    UNION
    SELECT other, origin FROM reachable JOIN conflicts ON one = upload_id WHERE origin < other
),
grouped AS (
    SELECT upload_id, min(origin) AS group_id FROM reachable GROUP BY upload_id
)
SELECT upload_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY turn) AS load_position
FROM grouped JOIN deliveries USING (upload_id)
