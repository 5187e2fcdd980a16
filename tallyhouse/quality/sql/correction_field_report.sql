SELECT column_name, count(*) AS resent_orders,
       count(*) FILTER (held <> sent OR held_null <> sent_null) AS changed_orders,
       count(*) FILTER (held_null AND NOT sent_null) AS filled_orders,
       count(*) FILTER (sent_null AND NOT held_null) AS emptied_orders
FROM (
    SELECT column_name,
           list_sort(list_distinct(list(text) FILTER (NOT is_sent))) AS held,
           list_sort(list_distinct(list(text) FILTER (is_sent))) AS sent,
           bool_or(text IS NULL AND NOT is_sent) AS held_null,
           bool_or(text IS NULL AND is_sent) AS sent_null
    FROM (
        SELECT uuid, false AS is_sent, CAST(COLUMNS(* EXCLUDE (uuid)) AS VARCHAR) FROM warehouse_orders
        UNION ALL
        SELECT uuid, true, CAST(COLUMNS(* EXCLUDE (uuid)) AS VARCHAR) FROM staged_orders
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (uuid, is_sent))))
    WHERE uuid IS NOT NULL
    GROUP BY uuid, column_name
    HAVING count(DISTINCT is_sent) = 2
)
GROUP BY column_name
