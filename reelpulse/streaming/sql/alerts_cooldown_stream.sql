WITH RECURSIVE candidates AS (
    SELECT city, window_start, min(msg_ts) AS alerted_at,
           row_number() OVER (PARTITION BY city ORDER BY alerted_at, window_start) AS turn
    FROM count_updates
    WHERE origin = 'topic' AND qualifies
    GROUP BY city, window_start
), successors AS (
    SELECT this.city, this.turn, min(later.turn) AS next_turn
    FROM candidates AS this
    JOIN candidates AS later
      ON later.city = this.city AND later.alerted_at >= this.alerted_at + INTERVAL 10 MINUTE
    GROUP BY ALL
), sent AS (
    SELECT city, turn, 0::BIGINT AS held_before FROM candidates WHERE turn = 1
    UNION ALL
    SELECT city, next_turn, next_turn - turn - 1 FROM sent JOIN successors USING (city, turn)
)
SELECT city, window_start, alerted_at, held_before
FROM sent
JOIN candidates USING (city, turn)
