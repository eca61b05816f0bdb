WITH charges AS (
    SELECT ticket_id IS NOT NULL AS air, coalesce(ticket_id, service_id) AS item_id,
        coalesce(sum(if(kind IN ('2', '4'), -amount, amount)), 0) AS amount
    FROM booking_charges
    GROUP BY 1, 2
), payments AS (
    SELECT ticket_id IS NOT NULL AS air, coalesce(ticket_id, service_id) AS item_id,
        coalesce(sum(amount), 0) AS amount
    FROM booking_payments
    GROUP BY 1, 2
)
SELECT if(air, 'air', 'service') AS kind, item_id,
    coalesce(c.amount, 0)::DECIMAL(19, 4) AS charged,
    coalesce(p.amount, 0)::DECIMAL(19, 4) AS paid,
    (paid - charged)::DECIMAL(19, 4) AS difference,
    CASE WHEN c.amount IS NULL THEN 'no_charges' WHEN p.amount IS NULL THEN 'no_payments'
        WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS state
FROM charges c FULL JOIN payments p USING (air, item_id)
WHERE item_id IS NOT NULL AND difference <> 0
