SELECT (row_number() OVER (ORDER BY city NULLS FIRST))::INT AS sort_no,
       city, ratings_per_minute, msg_ts, count(*) OVER () AS city_count
FROM (SELECT * FROM served_rows QUALIFY recency = min(recency) OVER (PARTITION BY city))
