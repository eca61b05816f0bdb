SELECT segment_id, booking_id, seq, origin, destination,
    coalesce(cabin, '') AS cabin,
    coalesce(strftime(departs_on, '%Y/%m/%d'), '') AS departs_on,
    coalesce(departure_time, '') AS departure_time,
    coalesce(arrival_time, '') AS arrival_time,
    coalesce(terminal, '') AS terminal,
    coalesce(carrier, '') AS carrier,
    coalesce(fare_basis, '') AS fare_basis,
    coalesce(flight, '') AS flight,
    coalesce(amount, 0) AS amount,
    coalesce(co2, 0) AS co2
FROM flight_segments
WHERE booking_id IN (SELECT booking_id FROM billing_queue)
