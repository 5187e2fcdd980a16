-- Each spelling of a country with the standard spelling and the totals of its group.
WITH RECURSIVE spellings AS (
    SELECT country, count(*) AS order_count, sum(total_revenue) AS revenue, lower(trim(country, ' ')) AS name
    FROM warehouse_orders
    WHERE country IS NOT NULL
    GROUP BY country
),
shortened AS (
    SELECT country, name,
           CASE WHEN length(name) >= 5
                THEN [name[:place - 1] || name[place + 1:] FOR place IN range(1, length(name) + 1)] END AS less_one
    FROM spellings
),
links AS (
    SELECT a.country AS one, b.country AS other
    FROM shortened a JOIN shortened b ON abs(length(a.name) - length(b.name)) <= 1
    WHERE a.name = b.name
       OR least(length(a.name), length(b.name)) >= 5
          AND (list_contains(a.less_one, b.name) OR list_contains(b.less_one, a.name)
               OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.less_one, b.less_one)]))
),
reachable(country, relative) AS (
    SELECT country, country FROM spellings
    UNION
    SELECT country, other FROM reachable JOIN links ON one = relative
)
SELECT own.country, own.order_count, first(kin.country ORDER BY kin.order_count DESC, kin.country) AS standard_country,
       CAST(sum(kin.order_count) AS BIGINT) AS group_orders, CAST(sum(kin.revenue) AS DECIMAL(18, 2)) AS group_revenue
FROM spellings own JOIN reachable USING (country) JOIN spellings kin ON kin.country = relative
GROUP BY own.country, own.order_count
