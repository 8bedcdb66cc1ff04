SELECT city, window_start,
       min(msg_ts) FILTER (qualifies) AS alerted_at,
       arg_min(ratings_per_minute, update_no) FILTER (qualifies) AS alert_count,
       floor((epoch_us(alerted_at) - epoch_us(window_start)) / 1000)::BIGINT AS delay_ms,
       arg_max(ratings_per_minute, update_no) AS final_count,
       final_count - alert_count AS shortfall
FROM count_updates
WHERE origin = 'warehouse'
GROUP BY city, window_start
HAVING bool_or(qualifies)
