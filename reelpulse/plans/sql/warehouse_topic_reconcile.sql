WITH stored AS (SELECT DISTINCT * FROM warehouse_rows),
     loaded AS (SELECT msg_partition, max(msg_offset) AS loaded_to FROM stored GROUP BY ALL)
SELECT msg_partition,
       CASE WHEN sent.msg_ts IS NULL THEN 'warehouse_only'
            WHEN stored.msg_ts IS NULL AND msg_offset < loaded_to THEN 'skipped'
            WHEN stored.msg_ts IS NULL THEN 'pending'
            WHEN sent.msg_ts = stored.msg_ts
             AND sent.msg_key IS NOT DISTINCT FROM encode(stored.msg_key)
             AND sent.msg_value IS NOT DISTINCT FROM encode(stored.msg_value) THEN 'matched'
            ELSE 'differs' END AS status,
       count(*) AS records, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM aggregate_records AS sent
FULL JOIN stored USING (msg_partition, msg_offset)
LEFT JOIN loaded USING (msg_partition)
GROUP BY ALL
