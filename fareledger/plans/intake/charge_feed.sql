SELECT charge_id, booking_id, ticket_id, service_id, seq, code,
    CASE c.kind WHEN '1' THEN 'C' WHEN '2' THEN 'D' WHEN '3' THEN 'I' WHEN '4' THEN 'R' END AS kind,
    coalesce(parent_code, '') AS parent_code,
    coalesce(rate, 0)::DECIMAL(8, 4) AS rate,
    if(c.kind IN ('2', '4'), -cash, cash) AS cash,
    if(c.kind IN ('2', '4'), -credit, credit) AS credit,
    if(c.kind IN ('2', '4'), -amount, amount) AS amount
FROM booking_charges c
JOIN bookings b USING (booking_id)
WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
