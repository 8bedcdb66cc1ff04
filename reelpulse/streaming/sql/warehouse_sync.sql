SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts,
       make_timestamp(epoch_us(msg_ts))::DATE AS msg_date, msg_key, msg_value, is_new
FROM (
    SELECT msg_partition, msg_offset, msg_ts, msg_key, msg_value, false AS is_new
    FROM warehouse_rows
    UNION ALL
    SELECT msg_partition, msg_offset, msg_ts,
           decode(msg_key, 'replace'), decode(msg_value, 'replace'), true
    FROM aggregate_records
)
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY is_new) = 1
