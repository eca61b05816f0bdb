WITH items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, fare, pay1, pay2, card1, card2 FROM tickets
    UNION ALL
    SELECT 'service', service_id, fare, pay1, pay2, card1, card2 FROM booked_services
), sent AS (
    SELECT unnest(['air', 'service']) AS kind, unnest([ticket_id, service_id]) AS item_id, *
    FROM booking_payments
    WHERE upper(trim(method)) IN (SELECT code FROM master_data m WHERE m.kind = 'METHOD')
), unsupplied AS (
    SELECT * FROM items ANTI JOIN sent USING (kind, item_id)
), slots AS (
    SELECT kind, item_id, 1 AS pay_no, card1 AS card, pay1 AS amount FROM unsupplied
    UNION ALL
    SELECT kind, item_id, if(pay1 > 0, 2, 1), card2, pay2 FROM unsupplied
)
SELECT kind, item_id,
    row_number() OVER (PARTITION BY kind, item_id ORDER BY seq NULLS FIRST, payment_id)::INTEGER
        AS pay_no,
    'supplied' AS origin, upper(trim(method)) AS method, card.instalments, amount
FROM sent SEMI JOIN items USING (kind, item_id)
UNION ALL
SELECT kind, item_id, pay_no, 'slot', if(trim(card.card_type) <> '', 'TC', 'EFE'),
    if(trim(card.card_type) <> '', coalesce(card.instalments, 1), NULL), amount
FROM slots
WHERE amount > 0
UNION ALL
SELECT kind, item_id, 1, 'fare', 'EFE', NULL, fare
FROM unsupplied
WHERE coalesce(pay1, 0) = 0 AND coalesce(pay2, 0) = 0 AND fare > 0
