-- Each archived rating once, with its score as a number if it is valid.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts),
       CASE WHEN regexp_full_match(rating, '0\.5|[1-4]\.[05]|5\.0') THEN rating::DOUBLE END AS score
FROM rating_archive
