WITH merged AS (
    SELECT ticket_id, admin_fee,
        CASE
            WHEN fee_method IN (SELECT code FROM master_data WHERE kind = 'METHOD') THEN fee_method
            WHEN trim(t.method) <> '' THEN t.method
            WHEN trim(card1.card_type) <> '' THEN 'TC'
            ELSE 'EFE'
        END AS method,
        if(trim(fee_card.card_type) <> '', fee_card.card_type, card1.card_type) AS card_type,
        if(trim(fee_card.card_number) <> '', fee_card.card_number, card1.card_number) AS number,
        if(trim(fee_card.expiry) <> '', fee_card.expiry, card1.expiry) AS expiry,
        if(trim(fee_card.auth_code) <> '', fee_card.auth_code, card1.auth_code) AS auth_code,
        if(trim(fee_card.voucher) <> '', fee_card.voucher, card1.voucher) AS voucher,
        coalesce(nullif(fee_card.instalments, 0), card1.instalments, 1) AS instalments
    FROM tickets t
    WHERE admin_fee > 0
)
SELECT ticket_id, method, card_type,
    if(length(number) > 5, right(number, 4), number) AS card_number,
    expiry, auth_code, voucher, instalments,
    if(method = 'TC', 0, admin_fee) AS cash, if(method = 'TC', admin_fee, 0) AS credit,
    if(card_type IN (SELECT code FROM master_data WHERE kind = 'CARD'), 'TC', 'EFE') AS paid_by
FROM merged
