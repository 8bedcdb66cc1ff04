SELECT city, window_start, ratings_per_minute, msg_ts,
       CASE WHEN origin = 'warehouse' THEN 'kept'
            WHEN bool_or(origin = 'warehouse') OVER same_window THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM count_updates
WINDOW same_window AS (PARTITION BY city, window_start)
QUALIFY row_number() OVER (
    same_window ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC, origin = 'topic'
) = 1
