SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS records, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       member.key IN ('movieId', 'rating', 'datetime', 'longitude', 'latitude', 'city') AS in_schema
FROM raw_messages, json_each(doc) AS member
GROUP BY ALL
