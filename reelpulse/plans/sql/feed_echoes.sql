SELECT feed_id, poll_id, polled_at, lag(poll_id) OVER in_turn AS same_as, ratings
FROM (SELECT poll_id, polled_at, count(*) AS ratings FROM feed_ratings GROUP BY ALL)
JOIN (SELECT DISTINCT poll_id, feed_id, response_body FROM feed_polls) USING (poll_id)
WINDOW in_turn AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)
QUALIFY response_body = lag(response_body) OVER in_turn
