-- With the whole topic as one backlog, a window's first published count is its full count.
SELECT *
FROM raw_minutes
WHERE ratings_per_minute > 20 AND city <> 'Unknown'
