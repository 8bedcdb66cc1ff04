-- The count messages of the topic and of the warehouse, told apart by `origin`.
SELECT *,
       CASE WHEN regexp_full_match(doc ->> '$.window_start', iso_instant)
            THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.window_start' AS TIMESTAMPTZ)))
       END AS window_start,
       CASE WHEN regexp_full_match(doc ->> '$.window_end', iso_instant)
            THEN make_timestamp(epoch_us(TRY_CAST(doc ->> '$.window_end' AS TIMESTAMPTZ)))
       END AS window_end,
       doc ->> '$.city' AS city,
       CASE WHEN json_type(doc, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.ratings_per_minute' AS BIGINT) END AS ratings_per_minute
FROM (
    SELECT origin, msg_partition, msg_offset,
           make_timestamp(epoch_us(msg_ts)) AS msg_ts,
           make_timestamp(epoch_us(synced_at)) AS synced_at,
           CASE WHEN TRY(json_type(content)) = 'OBJECT' THEN content END AS doc,
           '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS iso_instant
    FROM (
        SELECT 'topic' AS origin, msg_partition, msg_offset, msg_ts, NULL AS synced_at,
               TRY(decode(msg_value)) AS content
        FROM aggregate_records
        UNION
        SELECT 'warehouse', msg_partition, msg_offset, msg_ts, synced_at, msg_value
        FROM warehouse_rows
    )
)
