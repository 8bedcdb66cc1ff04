WITH names AS (
    SELECT city AS name, lower(trim(city, ' ')) AS stored, min(synced_at) AS known_since
    FROM served_rows
    WHERE city IS NOT NULL
    GROUP BY ALL
), misses AS (
    SELECT city, lower(trim(city, ' ')) AS asked, count(DISTINCT lookup_id) AS lookups
    FROM city_lookups
    JOIN city_lookups_as_of USING (lookup_id)
    WHERE status = 404
    GROUP BY ALL
)
SELECT city,
       CASE WHEN name = city THEN 'too_early'
            WHEN name <> city THEN 'misspelt'
            ELSE 'no_such_city' END AS cause,
       nullif(name, city) AS suggestion, lookups
FROM misses
LEFT JOIN names ON asked = stored OR list_has_any(
    -- DuckDB's own edit distance counts bytes, so the three kinds of edit are spelled out.
    [true], [
        left(asked, n) = left(stored, n)
        AND (substr(asked, n + 2) IN (substr(stored, n + 1), substr(stored, n + 2))
             OR substr(asked, n + 1) = substr(stored, n + 2))
        FOR n IN range(length(stored) + 1)
    ])
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY name <> city, asked <> stored, known_since, name) = 1
