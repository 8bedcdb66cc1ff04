SELECT msg_date, msg_date < DATE '2025-04-21' - 30 AS expired,
       count_if(NOT is_new)::BIGINT AS records_before,
       if(expired, 0, count(*)) AS records_after, NOT expired AS on_storage
FROM warehouse_sync
GROUP BY msg_date
