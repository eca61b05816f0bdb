WITH routed AS (
    SELECT t.ticket_id, b.booking_id,
        if(b.gds = 2 OR coalesce(trim(t.route), '') = '', b.route, t.route) AS route
    FROM tickets t JOIN bookings b USING (booking_id)
    WHERE NOT t.used AND b.booking_id IN (SELECT booking_id FROM billing_queue)
), stopped AS (
    SELECT *, [upper(trim(s)) FOR s IN string_split(route, '/') IF trim(s) <> ''] AS stops
    FROM routed
), paired AS (
    SELECT t.ticket_id, t.booking_id, s.seq, s.segment_id, s.carrier,
        len([i FOR i IN range(1, len(stops))
            IF stops[i] = s.origin AND stops[i + 1] = s.destination]) > 0 AS on_route
    FROM stopped t
    LEFT JOIN flight_segments s ON s.booking_id = t.booking_id AND s.carrier IS NOT NULL
)
SELECT ticket_id, booking_id, count(*) FILTER (on_route) AS matched,
    left(coalesce(
        string_agg(carrier, '/' ORDER BY seq NULLS FIRST, segment_id) FILTER (on_route),
        string_agg(carrier, '/' ORDER BY seq NULLS FIRST, segment_id),
        ''
    ), 47) AS carriers
FROM paired
GROUP BY ticket_id, booking_id
