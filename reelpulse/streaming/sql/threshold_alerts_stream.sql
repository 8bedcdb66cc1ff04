SELECT city, window_start, ratings_per_minute,
       city || '|' || strftime(window_start, '%Y-%m-%d %H:%M:%S') AS msg_key,
       concat('{"window_start":', to_json(doc ->> '$.window_start'),
              ',"window_end":' || to_json(doc ->> '$.window_end'),
              ',"city":', to_json(city),
              ',"ratings_per_minute":', ratings_per_minute, '}') AS msg_value
FROM count_updates
WHERE origin = 'topic' AND qualifies
QUALIFY update_no = min(update_no) OVER (PARTITION BY city, window_start)
