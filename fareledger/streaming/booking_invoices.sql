-- What the billing stream ends with, except for the numbers: those follow the order of arrival.
WITH invoices AS (
    SELECT b.booking_id, count(*) AS ticket_count,
        sum(coalesce(t.fare, 0) + coalesce(t.vat, 0) + coalesce(t.other, 0)
            + CASE WHEN t.airport_tax < 0 OR t.fuel < 0 OR t.other < 0
                THEN coalesce(t.airport_tax, 0) + coalesce(t.fuel, 0) ELSE 0 END)
            ::DECIMAL(19, 4) AS total
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
    GROUP BY b.booking_id
)
SELECT booking_id, b.locator, ticket_count, total,
    CASE
        WHEN branch.office IS NULL OR trim(b.branch) <> '' AND trim(b.implant) <> ''
            AND implant.parent IS DISTINCT FROM b.branch THEN 'office'
        WHEN coalesce(trim(b.seller), '') = '' THEN 'seller'
        ELSE 'issued'
    END AS status,
    CASE WHEN status = 'issued' THEN
        coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
    END AS office
FROM invoices
JOIN bookings b USING (booking_id)
LEFT JOIN offices branch ON branch.office = if(trim(b.branch) <> '', b.branch, 'OFP')
LEFT JOIN offices implant ON implant.office = if(trim(b.branch) <> '', b.implant, NULL)
LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
