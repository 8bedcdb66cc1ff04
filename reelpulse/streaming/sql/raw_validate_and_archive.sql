SELECT msg_partition, msg_offset, msg_ts::DATE AS ingest_date,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN msg_ts IS NULL THEN 'no_time'
            WHEN message.movie_id IS NULL THEN 'bad_movie'
            WHEN score IS NULL THEN 'bad_rating'
            WHEN given_at IS NULL THEN 'bad_datetime'
            WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE THEN 'bad_point'
            WHEN coalesce(city_name, '') = '' THEN 'bad_city'
            ELSE 'ok' END AS verdict
FROM raw_messages AS message
JOIN raw_decode USING (msg_partition, msg_offset)
