-- The object elements of the answered polls.
SELECT poll_id, polled_at, element_no::INT AS element_no,
       element ->> '$.movieId' AS movie_id,
       element ->> '$.rating' AS rating,
       element ->> '$.datetime' AS rated_at,
       CASE WHEN json_type(element, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (element ->> '$.longitude')::DOUBLE END AS longitude,
       CASE WHEN json_type(element, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (element ->> '$.latitude')::DOUBLE END AS latitude
FROM (
    SELECT poll_id, polled_at, unnest(elements) AS element, unnest(range(len(elements))) AS element_no
    FROM (
        SELECT DISTINCT poll_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
               TRY(json_extract(response_body, '$[*]')) AS elements
        FROM feed_polls
        WHERE http_status < 400
    )
)
WHERE json_type(element) = 'OBJECT'
