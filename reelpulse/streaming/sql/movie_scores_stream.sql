SELECT movie_id, count(*) AS ratings, count(score) AS scored, avg(score) AS mean_rating,
       max(msg_ts) AS last_ts
FROM raw_messages
WHERE movie_id IS NOT NULL
GROUP BY movie_id
