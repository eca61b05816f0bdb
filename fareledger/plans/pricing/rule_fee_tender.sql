WITH known AS (
    SELECT t.*, m.code AS fee_paid_by, fee_type.code AS fee_type,
        if(own_type.lodge, a.stored_card, NULL) AS lodged,
        [c.method FOR c IN o.own_cards IF c.card_number = t.card1.card_number][1] AS own_method,
        coalesce(fare_cash, 0) + coalesce(vat_cash, 0) + coalesce(other_cash, 0) AS cash,
        coalesce(fare_credit, 0) + coalesce(vat_credit, 0) + coalesce(other_credit, 0) AS credit
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN offices o ON o.office = if(trim(b.implant) <> '', b.implant, b.branch)
    LEFT JOIN client_accounts a ON a.client = upper(trim(b.client))
    LEFT JOIN master_data m ON m.kind = 'METHOD' AND m.code = t.fee_method
    LEFT JOIN master_data fee_type ON fee_type.kind = 'CARD'
        AND fee_type.code = t.fee_card.card_type
    LEFT JOIN master_data own_type ON own_type.kind = 'CARD' AND own_type.code = t.card1.card_type
), tendered AS (
    SELECT *,
        CASE
            WHEN fee_paid_by IS NOT NULL
                THEN [fee_paid_by, fee_type, if(fee_type IS NULL, NULL, fee_card.card_number)]
            WHEN lodged IS NOT NULL THEN [lodged.method, lodged.card_type, lodged.card_number]
            ELSE ['EFE']
        END AS tender
    FROM known
)
SELECT ticket_id, own_method,
    CASE WHEN own_method = 'EFE' THEN 'cash'
        WHEN method = 'TC' OR cash = 0 AND credit <> 0 THEN 'credit' ELSE 'cash' END AS side,
    tender[1] AS pay_method, tender[2] AS card_type,
    if(length(tender[3]) > 5, right(tender[3], 4), tender[3]) AS card_number
FROM tendered
