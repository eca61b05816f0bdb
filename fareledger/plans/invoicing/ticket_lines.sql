WITH trips AS (
    SELECT booking_id, list(destination ORDER BY seq NULLS FIRST, segment_id)[1] AS destination,
        min(departs_on)::DATE AS starts_on, max(departs_on)::DATE AS ends_on
    FROM flight_segments
    GROUP BY booking_id
), pending AS (
    SELECT t.*, b.locator, b.booked_at, b.gds, b.route AS booking_route,
        (SELECT count(*) FROM tickets other WHERE other.booking_id = b.booking_id) AS siblings
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
)
SELECT ticket_id, locator, ticket_number, booked_at AS issued_at,
    left(if(trim(route) <> '' AND gds IS DISTINCT FROM 2 AND siblings > 1, route, booking_route),
        63)
        AS route,
    coalesce(destination, 'XXX') AS destination, starts_on, ends_on, commission,
    fare AS commission_base, coalesce(billed_share, 100)::DECIMAL(8, 4) AS billed_share,
    coalesce(passengers, 1) AS passengers
FROM pending JOIN trips USING (booking_id)
