WITH days AS (
    SELECT ingest_ts::DATE AS rating_date, movie_id, count(*) AS ratings,
           coalesce(sum(count(*)) OVER (
               PARTITION BY movie_id ORDER BY rating_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0)::BIGINT AS prior_ratings,
           7 * ratings / (prior_ratings + 7) AS lift
    FROM archived_ratings
    WHERE ingest_ts IS NOT NULL AND regexp_full_match(movie_id, '[0-9]+')
    GROUP BY rating_date, movie_id
)
SELECT rating_date,
       (row_number() OVER (PARTITION BY rating_date ORDER BY lift DESC, ratings DESC, movie_id))::INT
           AS place,
       movie_id, ratings, prior_ratings, lift
FROM days
WHERE ratings >= 3
QUALIFY place <= 10
