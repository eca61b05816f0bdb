-- What the stream of late parts ends with, except for the numbers: those follow the arrivals.
WITH items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, booking_id, used, voided,
        coalesce(fare, 0) + coalesce(vat, 0) + coalesce(other, 0)
            + CASE WHEN airport_tax < 0 OR fuel < 0 OR other < 0
                THEN coalesce(airport_tax, 0) + coalesce(fuel, 0) ELSE 0 END AS total
    FROM tickets
    UNION ALL
    SELECT 'service', service_id, booking_id, used, voided,
        coalesce(fare, 0) + coalesce(vat, 0) + coalesce(other, 0)
    FROM booked_services
), billed AS (
    SELECT i.kind, item_id, booking_id, total::DECIMAL(19, 4) AS total,
        CASE
            WHEN branch.office IS NULL OR trim(b.branch) <> '' AND trim(b.implant) <> ''
                AND implant.parent IS DISTINCT FROM b.branch THEN 'office'
            WHEN coalesce(trim(b.seller), '') = '' THEN 'seller'
            ELSE 'issued'
        END AS status,
        CASE WHEN status = 'issued' THEN
            coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
        END AS office
    FROM items i
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    LEFT JOIN offices branch ON branch.office = if(trim(b.branch) <> '', b.branch, 'OFP')
    LEFT JOIN offices implant ON implant.office = if(trim(b.branch) <> '', b.implant, NULL)
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
    WHERE NOT used AND NOT voided AND booking_id IN (SELECT booking_id FROM billing_queue)
        AND CASE WHEN i.kind = 'air'
            THEN booking_id IN (SELECT booking_id FROM flight_segments)
                AND (a.profile IS NULL OR a.profile.opt_out = false)
            ELSE b.gds::VARCHAR IN (SELECT code FROM master_data m WHERE m.kind = 'GDS' AND enabled)
        END
)
FROM billed
UNION ALL
SELECT DISTINCT 'booking', booking_id, booking_id, 0::DECIMAL(19, 4),
    if(booking_id IN (SELECT booking_id FROM bookings), 'waiting', 'no_booking'), NULL
FROM billing_queue
WHERE booking_id NOT IN (SELECT booking_id FROM billed)
