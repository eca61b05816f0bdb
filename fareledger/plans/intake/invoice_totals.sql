WITH items AS (
    SELECT b.locator AS invoice_key, b.booking_id, t.currency,
        coalesce(t.fare, 0) + coalesce(t.vat, 0) + coalesce(t.other, 0)
            + CASE WHEN t.airport_tax < 0 OR t.fuel < 0 OR t.other < 0
                THEN coalesce(t.airport_tax, 0) + coalesce(t.fuel, 0) ELSE 0 END AS amount
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
    UNION ALL
    SELECT b.locator || '-C', b.booking_id, s.currency,
        coalesce(s.fare, 0) + coalesce(s.vat, 0) + coalesce(s.other, 0)
    FROM booked_services s
    JOIN bookings b USING (booking_id)
    WHERE NOT s.used AND NOT s.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.gds::VARCHAR IN (SELECT code FROM master_data WHERE kind = 'GDS' AND enabled)
)
SELECT invoice_key, min(booking_id) AS booking_id, count(*) AS item_count,
    sum(amount)::DECIMAL(19, 4) AS total, min(i.currency) AS currency,
    count(DISTINCT i.currency) > 1 AS mixed_currencies
FROM items i
GROUP BY invoice_key
