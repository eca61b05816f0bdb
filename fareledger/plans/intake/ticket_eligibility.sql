SELECT t.ticket_id, a.client AS account,
    CASE
        WHEN b.booking_id IS NULL THEN 'no_booking'
        WHEN coalesce(t.used, true) THEN 'used'
        WHEN coalesce(t.voided, true) THEN 'void'
        WHEN b.booking_id NOT IN (SELECT booking_id FROM billing_queue) THEN 'not_queued'
        WHEN a.enrolled IS NOT TRUE THEN 'not_enrolled'
        WHEN a.profile IS NOT NULL AND coalesce(a.profile.opt_out, true) THEN 'opted_out'
        WHEN b.booking_id NOT IN (SELECT booking_id FROM flight_segments) THEN 'no_segment'
        ELSE 'billable'
    END AS reason
FROM tickets t
LEFT JOIN bookings b ON b.booking_id = t.booking_id
LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
