WITH pending AS (
    SELECT t.ticket_id, b.booking_id
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
)
SELECT ticket_id, segment_id,
    row_number() OVER (PARTITION BY ticket_id ORDER BY seq NULLS FIRST, segment_id)::INTEGER
        AS leg_no,
    origin, destination, departs_on, coalesce(carrier, '') AS carrier,
    coalesce(flight, '') AS flight,
    coalesce(cabin, '') AS cabin, coalesce(amount, 0) AS amount, coalesce(co2, 0) AS co2
FROM pending JOIN flight_segments USING (booking_id)
