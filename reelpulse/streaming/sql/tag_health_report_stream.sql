WITH polls AS (
    SELECT DISTINCT poll_id, feed_id,
           date_trunc('hour', make_timestamp(epoch_us(polled_at))) AS hour_start,
           CASE WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN TRY(json_type(response_body)) = 'ARRAY' THEN 'ok'
                ELSE 'bad_body' END AS outcome,
           if(outcome = 'ok', TRY(json_array_length(response_body))::BIGINT, 0) AS elements
    FROM feed_polls
), ratings AS (
    SELECT poll_id, count(*) AS objects, count(*) - count(first_rank) AS uncovered
    FROM feed_ratings
    LEFT JOIN point_cities USING (longitude, latitude)
    GROUP BY poll_id
)
SELECT feed_id, hour_start, outcome, count(*) AS polls,
       sum(coalesce(objects, 0))::BIGINT AS published,
       sum(elements - coalesce(objects, 0))::BIGINT AS skipped_elements,
       sum(coalesce(uncovered, 0))::BIGINT AS unknown_ratings,
       (SELECT count(*) FROM city_shapes)
       - (SELECT count(*) FROM well_formed_shapes WHERE kind = 'city') AS unusable_shapes
FROM polls
LEFT JOIN ratings USING (poll_id)
GROUP BY feed_id, hour_start, outcome
