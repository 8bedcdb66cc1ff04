SELECT rating_id, rank AS zone_id, CASE WHEN rank IS NULL THEN 'Unknown' ELSE label END AS zone_name
FROM archived_ratings
LEFT JOIN (SELECT * FROM covered_points WHERE kind = 'zone') USING (longitude, latitude)
QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY rank) = 1
