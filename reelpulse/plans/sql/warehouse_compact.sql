SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts, msg_key, msg_value,
       count(*) OVER same_key AS versions
FROM (SELECT DISTINCT * FROM warehouse_rows)
WINDOW same_key AS (PARTITION BY msg_key, CASE WHEN msg_key IS NULL THEN [msg_partition, msg_offset] END)
QUALIFY row_number() OVER (same_key ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
