SELECT msg_partition, msg_offset, msg_ts AS ingest_ts, doc IS NOT NULL AS readable,
       doc ->> '$.movieId' AS movie_id,
       doc ->> '$.rating' AS rating,
       doc ->> '$.datetime' AS rated_at,
       CASE WHEN json_type(doc, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.longitude')::DOUBLE END AS longitude,
       CASE WHEN json_type(doc, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.latitude')::DOUBLE END AS latitude,
       city
FROM raw_messages
