WITH RECURSIVE sized AS (
    SELECT city, window_start, count(*) OVER (PARTITION BY city) AS size FROM alerting_minutes
), links AS (
    SELECT one.city AS a, other.city AS b
    FROM sized AS one
    JOIN sized AS other USING (window_start)
    GROUP BY a, b, one.size, other.size
    HAVING count(*) >= 2 AND 5 * count(*) >= one.size + other.size - count(*)
), reached AS (
    SELECT city, size, city AS member FROM sized
    UNION
    SELECT city, size, b FROM reached JOIN links ON a = member
)
SELECT city, size AS alert_minutes, min(member) AS group_city, count(*) AS group_size
FROM reached
GROUP BY ALL
