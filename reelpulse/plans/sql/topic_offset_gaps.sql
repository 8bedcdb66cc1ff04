SELECT table_name, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY table_name, msg_partition ORDER BY msg_offset) - 1
           AS last_missing,
       last_missing - msg_offset AS missing
FROM (
    SELECT 'raw_records' AS table_name, msg_partition, msg_offset FROM raw_records
    UNION
    SELECT 'aggregate_records', msg_partition, msg_offset FROM aggregate_records
    UNION
    SELECT 'warehouse_rows', msg_partition, msg_offset FROM warehouse_rows
)
QUALIFY missing > 0
