-- The usable count messages, numbered within their window from the first and from the last sent.
SELECT origin, city, window_start, ratings_per_minute, msg_ts, msg_partition, msg_offset, doc,
       row_number() OVER (same_window ORDER BY msg_ts, msg_partition, msg_offset) AS update_no,
       update_no = count(*) OVER same_window AS is_last,
       ratings_per_minute > 20 AND city <> 'Unknown' AS qualifies
FROM count_messages
WHERE json_type(doc, '$.city') = 'VARCHAR'
  AND window_start IS NOT NULL
  AND ratings_per_minute IS NOT NULL
WINDOW same_window AS (PARTITION BY origin, city, window_start)
