WITH routed AS (
    SELECT t.ticket_id, booking_id,
        left(if(trim(t.route) <> '' AND b.gds IS DISTINCT FROM 2
            AND count(*) OVER (PARTITION BY booking_id) > 1, t.route, b.route), 63) AS route
    FROM tickets t JOIN bookings b USING (booking_id)
), stopped AS (
    SELECT *, [upper(trim(s)) FOR s IN string_split(route, '/') IF trim(s) <> ''] AS stops
    FROM routed
), legs AS (SELECT *, unnest(range(1, len(stops))) AS leg_no FROM stopped)
SELECT ticket_id, leg_no::INTEGER AS leg_no, stops[leg_no] AS origin,
    stops[leg_no + 1] AS destination,
    EXISTS (
        SELECT 1 FROM flight_segments s
        WHERE s.booking_id = l.booking_id
            AND s.origin = stops[l.leg_no] AND s.destination = stops[l.leg_no + 1]
    ) AS flown
FROM legs l
