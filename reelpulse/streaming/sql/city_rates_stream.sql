SELECT concat_ws('|', city, strftime(window_start, '%Y-%m-%d %H:%M:%S')) AS msg_key,
       concat('{"window_start":"', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
              '","window_end":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z'), '"',
              ',"city":' || to_json(city),
              ',"ratings_per_minute":', ratings_per_minute, '}') AS msg_value,
       ratings_per_minute
FROM raw_minutes
