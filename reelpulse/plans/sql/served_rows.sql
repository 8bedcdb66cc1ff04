-- Warehouse rows as lookups see them; `recency` is 1 for the most recently sent.
SELECT *, row_number() OVER (ORDER BY msg_ts DESC, window_start DESC NULLS LAST,
                                      msg_partition DESC, msg_offset DESC) AS recency
FROM (
    SELECT msg_partition, msg_offset, msg_ts, synced_at,
           CASE WHEN json_type(doc, '$.city') NOT IN ('OBJECT', 'ARRAY')
                THEN doc ->> '$.city' END AS city,
           CASE WHEN json_type(doc, '$.window_start') NOT IN ('OBJECT', 'ARRAY')
                THEN doc ->> '$.window_start' END AS window_start,
           CASE WHEN regexp_full_match(doc ->> '$.ratings_per_minute', '[+-]?[0-9]+')
                THEN TRY_CAST(doc ->> '$.ratings_per_minute' AS BIGINT) END AS ratings_per_minute
    FROM count_messages
    WHERE origin = 'warehouse'
)
