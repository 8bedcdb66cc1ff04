-- Raw records with their value as `doc` if it is a JSON object.
SELECT *,
       doc ->> '$.city' AS city,
       CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> '$.city' END AS city_name,
       CASE WHEN json_type(doc, '$.movieId') = 'VARCHAR'
             AND regexp_full_match(doc ->> '$.movieId', '[0-9]+')
            THEN doc ->> '$.movieId' END AS movie_id,
       CASE WHEN json_type(doc, '$.rating') = 'VARCHAR'
             AND regexp_full_match(doc ->> '$.rating', '0\.5|[1-4]\.[05]|5\.0')
            THEN (doc ->> '$.rating')::DOUBLE END AS score,
       CASE WHEN strftime(try_strptime(doc ->> '$.datetime', '%Y-%m-%d %H:%M:%S'),
                          '%Y-%m-%d %H:%M:%S') = (doc ->> '$.datetime')
            THEN try_strptime(doc ->> '$.datetime', '%Y-%m-%d %H:%M:%S') END AS given_at,
       date_trunc('minute', msg_ts) AS window_start
FROM (
    SELECT msg_partition, msg_offset, msg_value,
           make_timestamp(epoch_us(msg_ts)) AS msg_ts,
           make_timestamp(epoch_us(appended_at)) AS appended_at,
           CASE WHEN TRY(json_type(content)) = 'OBJECT' THEN content END AS doc
    FROM (SELECT *, TRY(decode(msg_value)) AS content FROM raw_records)
)
