WITH billed AS (
    SELECT t.ticket_id, t.currency, b.booking_id, b.locator, b.seller,
        nullif(upper(trim(b.client)), '') AS client,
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
), keyed AS (
    SELECT *,
        coalesce(
            client || '-' || (row_number() OVER (PARTITION BY client ORDER BY ticket_id) - 1) // 5,
            locator
        ) AS invoice_key
    FROM billed
)
SELECT min(ticket_id) AS first_ticket_id, invoice_key, client,
    arg_min(booking_id, ticket_id) AS booking_id, count(*) AS ticket_count,
    sum(amount)::DECIMAL(19, 4) AS total,
    CASE WHEN arg_min(coalesce(trim(seller), ''), ticket_id) = '' THEN 'seller'
        WHEN count(DISTINCT currency) > 1 THEN 'currency' ELSE 'issued' END AS status
FROM keyed
GROUP BY client, invoice_key
