WITH merged AS (
    SELECT t.*, b.card_auth AS auth, k.lodge,
        if(b.card_auth IS NULL, t.card1.card_number, b.card_auth.card_number) AS air_number,
        if(b.card_auth IS NULL, t.fee_card.card_number, b.card_auth.card_number) AS fee_number,
        if(b.card_auth IS NULL, t.fee_card.card_type, b.card_auth.card_type) AS fee_card_type
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN master_data k ON k.kind = 'CARD' AND k.code = t.card1.card_type
)
SELECT ticket_id,
    if(length(air_number) > 5, right(air_number, 4), air_number) AS card_number,
    CASE WHEN lodge AND coalesce(trim(card1.auth_code), '') = '' THEN ticket_number
        WHEN trim(auth.air_code) <> '' THEN auth.air_code
        WHEN trim(card1.auth_code) <> '' THEN card1.auth_code ELSE '' END AS auth_code,
    CASE WHEN lodge AND coalesce(trim(card1.voucher), '') = '' THEN left(ticket_number, 10)
        WHEN trim(auth.air_voucher) <> '' THEN auth.air_voucher
        WHEN trim(card1.voucher) <> '' THEN card1.voucher ELSE '' END AS voucher,
    coalesce(auth.instalments, card1.instalments, 0) AS instalments,
    CASE WHEN trim(fee_method) <> '' THEN trim(fee_method)
        WHEN trim(card1.card_type) <> '' AND auth IS NOT NULL AND auth.fee_reversal IS NULL
            THEN 'TC' END AS fee_method,
    fee_card_type,
    if(length(fee_number) > 5 AND fee_card_type IS DISTINCT FROM 'PV', right(fee_number, 4),
        fee_number) AS fee_card_number,
    CASE WHEN trim(auth.fee_code) <> '' THEN auth.fee_code
        WHEN trim(fee_card.auth_code) <> '' THEN fee_card.auth_code ELSE '' END AS fee_auth_code
FROM merged
