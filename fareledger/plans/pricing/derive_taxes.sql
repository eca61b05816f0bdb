SELECT c.charge_id, p.charge_id IS NOT NULL AS derived,
    if(derived, round(p.amount * c.rate * 0.01, 2), c.amount)::DECIMAL(19, 4) AS amount,
    if(derived, round(p.cash * c.rate * 0.01, 2), c.cash)::DECIMAL(19, 4) AS cash,
    if(derived, round(p.credit * c.rate * 0.01, 2), c.credit)::DECIMAL(19, 4) AS credit
FROM booking_charges c
LEFT JOIN booking_charges p
    ON p.ticket_id IS NOT DISTINCT FROM c.ticket_id
    AND p.service_id IS NOT DISTINCT FROM c.service_id
    AND coalesce(p.ticket_id, p.service_id) IS NOT NULL AND p.kind = '1' AND p.amount <> 0
    AND p.code = if(c.kind = '3' AND coalesce(c.amount, 0) = 0 AND c.rate <> 0, c.parent_code, NULL)
QUALIFY row_number() OVER (PARTITION BY c.charge_id ORDER BY p.seq NULLS FIRST, p.charge_id) = 1
