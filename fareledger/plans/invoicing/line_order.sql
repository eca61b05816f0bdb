WITH pending AS (
    SELECT b.locator, t.ticket_id, t.ticket_number, b.fees
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
), lines AS (
    SELECT locator, ticket_id, 0 AS fee_no FROM pending
    UNION ALL
    SELECT locator, ticket_id, fee_no::INTEGER
    FROM (SELECT *, unnest(fees) AS fee, generate_subscripts(fees, 1) AS fee_no FROM pending)
    WHERE fee.concept IN (SELECT code FROM master_data WHERE kind = 'CONCEPT')
        AND ticket_number
            = rtrim(fee.ticket_number)[if(length(rtrim(fee.ticket_number)) >= 13, 4, 1):]
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY locator ORDER BY fee_no > 0, ticket_id, fee_no)::INTEGER
            AS line_no
    FROM lines
)
SELECT l.locator, l.line_no, l.ticket_id, l.fee_no, if(l.fee_no > 0, p.line_no, NULL) AS parent_line
FROM numbered l JOIN numbered p ON p.ticket_id = l.ticket_id AND p.fee_no = 0
