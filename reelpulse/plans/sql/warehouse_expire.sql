SELECT make_timestamp(epoch_us(msg_ts))::DATE AS msg_date,
       msg_date < max(msg_date) OVER () - 30 AS expired,
       count(*) AS rows_before,
       CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM warehouse_rows
GROUP BY msg_date
