WITH trips AS (
    SELECT booking_id, count(*) AS segments,
        list(origin ORDER BY seq NULLS FIRST, segment_id) AS origins,
        list(destination ORDER BY seq NULLS FIRST, segment_id) AS destinations,
        min(departs_on)::DATE AS starts_on, max(departs_on)::DATE AS ends_on
    FROM flight_segments
    GROUP BY booking_id
)
SELECT booking_id, coalesce(segments, 0) AS segment_count,
    if(segments > 0, array_to_string([coalesce(a, '') FOR a IN origins[:1] || destinations], '-'),
        '')
        AS route,
    coalesce(destinations[1], 'XXX') AS first_destination,
    if(origins[1] = destinations[-1], 'RT', 'OW') AS trip_type,
    coalesce(list_has_any(
        origins || destinations,
        (SELECT list(code) FROM master_data m WHERE m.kind = 'AIRPORT' AND m.exempt)
    ), false) AS exempt,
    starts_on, ends_on
FROM bookings LEFT JOIN trips USING (booking_id)
