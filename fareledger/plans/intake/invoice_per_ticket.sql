SELECT 'air' AS kind, t.ticket_id AS item_id, b.booking_id,
    b.locator || repeat(' ', 20) || row_number() OVER (PARTITION BY b.locator ORDER BY t.ticket_id)
        AS invoice_key
FROM tickets t
JOIN bookings b USING (booking_id)
LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
WHERE NOT t.used AND NOT t.voided
    AND b.booking_id IN (SELECT booking_id FROM billing_queue)
    AND b.booking_id IN (SELECT booking_id FROM flight_segments)
    AND (a.profile IS NULL OR a.profile.opt_out = false)
UNION ALL
SELECT 'service', s.service_id, b.booking_id, b.locator || '-C'
FROM booked_services s
JOIN bookings b USING (booking_id)
WHERE NOT s.used AND NOT s.voided
    AND b.booking_id IN (SELECT booking_id FROM billing_queue)
    AND b.gds::VARCHAR IN (SELECT code FROM master_data WHERE kind = 'GDS' AND enabled)
