WITH ratings AS (
    SELECT city, coalesce(first_city, 'Unknown') AS new_city,
           date_trunc('minute', ingest_ts) AS window_start
    FROM archived_ratings
    LEFT JOIN point_cities USING (longitude, latitude)
    WHERE ingest_ts IS NOT NULL
), counts AS (
    SELECT city, window_start, count_if(is_old)::BIGINT AS old_count,
           count_if(NOT is_old)::BIGINT AS new_count
    FROM (SELECT city, window_start, true AS is_old FROM ratings
          UNION ALL
          SELECT new_city, window_start, false FROM ratings)
    GROUP BY ALL
)
SELECT *, CASE WHEN city IS NULL OR city = 'Unknown' THEN 'none'
               WHEN old_count > 20 AND new_count > 20 THEN 'kept'
               WHEN old_count > 20 THEN 'withdrawn'
               WHEN new_count > 20 THEN 'raised'
               ELSE 'none' END AS alert_change
FROM counts
WHERE old_count <> new_count
