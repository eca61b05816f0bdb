SELECT t.ticket_id,
    'Tkt ' || t.ticket_number || ' - ' || t.last_name || ' ' || t.first_name AS description,
    (coalesce(t.admin_fee, 0) + if(a.profile.vat_exempt, coalesce(t.admin_fee_vat, 0), 0))
        ::DECIMAL(19, 4) AS admin_fee,
    if(a.profile.vat_exempt, 0, coalesce(t.admin_fee_vat, 0)) AS admin_fee_vat,
    if(b.transaction_type IN ('A', 'B'), '1', b.transaction_type) AS transaction_type,
    if(t.conjunctions > 0 AND b.gds = 1, t.conjunctions - 1, t.conjunctions) AS conjunctions,
    coalesce(if(trim(b.tour_code) <> '', b.tour_code, t.tour_code), '') AS tour_code,
    if(t.billed_share > 0 AND t.billed_share < 100, 100 - t.billed_share, t.billed_share)
        ::DECIMAL(8, 4) AS remaining_share,
    if(trim(b.department) <> '', b.department, b.cost_center) AS cost_center,
    if(trim(b.category) <> '', b.category, 'STD') AS category
FROM tickets t
JOIN bookings b USING (booking_id)
LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
WHERE NOT t.used AND NOT t.voided
    AND b.booking_id IN (SELECT booking_id FROM billing_queue)
    AND b.booking_id IN (SELECT booking_id FROM flight_segments)
    AND (a.profile IS NULL OR a.profile.opt_out = false)
