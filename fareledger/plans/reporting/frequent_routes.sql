WITH routes AS (
    SELECT [upper(trim(s)) FOR s IN string_split(route, '/') IF trim(s) <> ''] AS stops
        FROM bookings
)
SELECT array_to_string(stops, '/') AS route, count(*) AS booking_count
FROM routes
WHERE len(stops) >= 2
GROUP BY stops
QUALIFY count(*) >= sum(count(*)) OVER () * 0.0004::DOUBLE
