SELECT coalesce(here.first_city, 'Unknown') AS city,
       CASE WHEN city_name = coalesce(here.first_city, 'Unknown') THEN 'right'
            WHEN city_name IS NULL OR trim(city_name, ' ') = '' THEN 'missing'
            WHEN lower(trim(city_name, ' ')) = lower(trim(coalesce(here.first_city, 'Unknown'), ' '))
                THEN 'misspelt'
            WHEN city_name = mirrored.first_city THEN 'swapped'
            ELSE 'wrong' END AS finding,
       count(*) AS records
FROM raw_decode AS sent
JOIN raw_messages USING (msg_partition, msg_offset)
LEFT JOIN point_cities AS here
       ON here.longitude = sent.longitude AND here.latitude = sent.latitude
LEFT JOIN point_cities AS mirrored
       ON mirrored.longitude = sent.latitude AND mirrored.latitude = sent.longitude
WHERE readable
GROUP BY 1, 2
