WITH polls AS (
    SELECT DISTINCT feed_id, poll_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
           coalesce(http_status < 400 AND TRY(json_type(response_body)) = 'ARRAY', false) AS good
    FROM feed_polls
), numbered AS (
    SELECT *, count_if(good) OVER in_order AS run, lead(polled_at) OVER in_order AS next_at
    FROM polls
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY polled_at, poll_id)
)
SELECT feed_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered
WHERE NOT good
GROUP BY feed_id, run
