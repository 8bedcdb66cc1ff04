WITH stepped AS (
    SELECT *, lag(window_start) OVER (PARTITION BY city ORDER BY window_start)
                  IS DISTINCT FROM window_start - INTERVAL 1 MINUTE AS opens
    FROM alerting_minutes
)
SELECT city, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 MINUTE AS episode_end, count(*) AS alert_minutes,
       max(peak) AS peak_count, first(window_start ORDER BY peak DESC, window_start) AS peak_start
FROM (SELECT *, count_if(opens) OVER (PARTITION BY city ORDER BY window_start) AS episode FROM stepped)
GROUP BY city, episode
