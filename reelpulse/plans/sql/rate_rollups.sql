SELECT grain, date_trunc(grain, window_start) AS period_start, city,
       sum(ratings_per_minute)::BIGINT AS ratings, count(*) AS windows,
       max(ratings_per_minute) AS peak_per_minute
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM count_updates)
WHERE origin = 'warehouse' AND is_last
GROUP BY grain, period_start, ROLLUP (city)
