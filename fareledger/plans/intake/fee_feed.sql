SELECT b.booking_id, fee_no::INTEGER AS fee_no,
    CASE WHEN length(rtrim(fee.ticket_number)) >= 13 THEN rtrim(fee.ticket_number)[4:]
        ELSE rtrim(fee.ticket_number) END AS ticket_number,
    fee.concept, fee.subcode, fee.amount, coalesce(fee.description, '') AS description
FROM (SELECT booking_id, unnest(fees) AS fee,
    generate_subscripts(fees, 1) AS fee_no FROM bookings) b
WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
