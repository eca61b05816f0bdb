WITH ids AS (
    SELECT 'bookings' AS table_name, booking_id FROM bookings
    UNION ALL SELECT 'tickets', booking_id FROM tickets
    UNION ALL SELECT 'booked_services', booking_id FROM booked_services
    UNION ALL SELECT 'flight_segments', booking_id FROM flight_segments
), widths AS (
    -- The narrowest ranges, from 65,536 ids up, of which a table does not need too many.
    SELECT table_name, min(bits) AS bits
    FROM (
        SELECT table_name, bits FROM ids, range(16, 63) AS tried(bits)
        GROUP BY table_name, bits
        HAVING count(DISTINCT booking_id >> bits) <= 64 + 4 * count(*) // 65536
    )
    GROUP BY table_name
)
SELECT table_name, (booking_id >> bits) * (1::BIGINT << bits) AS first_id,
    booking_id | ((1::BIGINT << bits) - 1) AS last_id,
    count(*) AS row_count, count(DISTINCT booking_id) AS booking_count
FROM ids JOIN widths USING (table_name)
GROUP BY ALL
