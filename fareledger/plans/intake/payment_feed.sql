SELECT payment_id, booking_id, ticket_id, service_id, seq, m.code AS method, m.name AS method_name,
    k.code IS NOT NULL AS card_known,
    coalesce(card.card_type, '') AS card_type,
    coalesce(if(length(card.card_number) > 5, right(card.card_number, 4), card.card_number), '')
        AS card_number,
    coalesce(card.expiry, '') AS expiry,
    coalesce(card.auth_code, '') AS auth_code,
    coalesce(card.voucher, '') AS voucher,
    coalesce(card.instalments, 0) AS instalments,
    coalesce(bank, '') AS bank,
    coalesce(reference, '') AS reference,
    amount
FROM booking_payments p
JOIN bookings b USING (booking_id)
JOIN master_data m ON m.kind = 'METHOD' AND m.code = upper(trim(p.method))
LEFT JOIN master_data k ON k.kind = 'CARD' AND k.code = p.card.card_type
WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
