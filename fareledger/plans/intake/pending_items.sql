WITH queued AS (
    SELECT b.booking_id, b.locator, b.scope, a.client AS account,
        coalesce(if(trim(b.client_name) <> '', b.client_name, a.name), '') AS client_name,
        b.booking_id IN (SELECT booking_id FROM flight_segments)
            AND (a.profile IS NULL OR a.profile.opt_out = false) AS bills_tickets,
        b.gds::VARCHAR IN (SELECT code FROM master_data WHERE kind = 'GDS' AND enabled)
            AS bills_services
    FROM bookings b
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
), items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, booking_id, locator, account, client_name, q.scope,
        if(q.scope = 2, 'TKI', 'TKN') AS concept, currency, fare, vat,
        coalesce(airport_tax, 0) AS airport_tax, coalesce(fuel, 0) AS fuel,
        coalesce(other, 0) AS other
    FROM tickets JOIN queued q USING (booking_id)
    WHERE NOT used AND NOT voided AND bills_tickets
    UNION ALL
    SELECT 'service', service_id, booking_id, locator, account, client_name,
        coalesce(nullif(s.scope, 0), nullif(q.scope, 0), 1),
        if(trim(concept) <> '', concept, 'GEN'), currency, fare, vat, 0, 0, coalesce(other, 0)
    FROM booked_services s JOIN queued q USING (booking_id)
    WHERE NOT used AND NOT voided AND bills_services
)
SELECT * REPLACE (
    if(airport_tax >= 0 AND fuel >= 0 AND other >= 0, other - airport_tax - fuel, other)
        ::DECIMAL(19, 4) AS other
)
FROM items
