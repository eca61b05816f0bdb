WITH items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, booking_id, currency, fare, fare_cash, fare_credit,
        used, voided, coalesce(trim(ticket_number), '') = '' AS unnumbered
    FROM tickets
    UNION ALL
    SELECT 'service', service_id, booking_id, currency, fare, fare_cash, fare_credit,
        used, voided, false
    FROM booked_services
)
SELECT i.kind, item_id, booking_id,
    concat_ws(',',
        CASE WHEN booking_id NOT IN (SELECT booking_id FROM bookings) THEN 'booking' END,
        CASE WHEN c.code IS NULL THEN 'currency' END,
        CASE WHEN fare IS NULL OR fare < 0 THEN 'fare' END,
        CASE WHEN used IS NULL OR voided IS NULL THEN 'flags' END,
        CASE WHEN unnumbered THEN 'number' END,
        CASE WHEN fare <> coalesce(fare_cash, 0) + coalesce(fare_credit, 0) THEN 'split' END
    ) AS faults
FROM items i
LEFT JOIN master_data c ON c.kind = 'CURRENCY' AND c.code = i.currency
WHERE faults <> ''
