WITH RECURSIVE dense AS (
    SELECT floor(longitude * 32)::INT AS x, floor(latitude * 32)::INT AS y,
           count(*) AS n, sum(longitude) AS lon, sum(latitude) AS lat
    FROM archived_ratings
    WHERE city = 'Unknown' AND abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY x, y
    QUALIFY n >= 2 AND n * 20000 >= sum(n) OVER ()
), reached AS (
    SELECT [x, y] AS origin, x, y FROM dense
    UNION
    SELECT origin, dense.x, dense.y
    FROM reached
    JOIN dense ON dense.x BETWEEN reached.x - 1 AND reached.x + 1
              AND dense.y BETWEEN reached.y - 1 AND reached.y + 1
)
SELECT least_cell[1] AS cell_x, least_cell[2] AS cell_y, count(*) AS cells, sum(n)::BIGINT AS ratings,
       sum(lon) / sum(n) AS centre_lon, sum(lat) / sum(n) AS centre_lat
FROM dense
JOIN (SELECT x, y, min(origin) AS least_cell FROM reached GROUP BY ALL) USING (x, y)
GROUP BY ALL
