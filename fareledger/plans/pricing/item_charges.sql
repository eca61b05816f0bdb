WITH items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, if(b.scope = 2, 'TKI', 'TKN') AS concept, fare, vat,
        coalesce(airport_tax, 0) AS tua, coalesce(fuel, 0) AS cmb,
        coalesce(other, 0) - if(tua >= 0 AND cmb >= 0 AND coalesce(other, 0) >= 0, tua + cmb, 0)
            AS otr
    FROM tickets LEFT JOIN bookings b USING (booking_id)
    UNION ALL
    SELECT 'service', service_id, concept, fare, vat, NULL, NULL, other FROM booked_services
), sent AS (
    SELECT 'air' AS kind, ticket_id AS item_id, code, c.kind AS digit, amount FROM booking_charges c
    UNION ALL
    SELECT 'service', service_id, code, kind, amount FROM booking_charges
), unsupplied AS (
    SELECT * FROM items ANTI JOIN sent USING (kind, item_id)
), own AS (
    SELECT kind, item_id, unnest(['TAR', 'IVA', 'TUA', 'CMB', 'OTR']) AS code,
        unnest([fare, vat, tua, cmb, otr])::DECIMAL(19, 4) AS amount
    FROM unsupplied
), scheduled AS (
    SELECT u.kind, item_id, unnest(c.schedule) AS e
    FROM unsupplied u JOIN master_data c ON c.kind = 'CONCEPT' AND c.code = u.concept
)
SELECT kind, item_id, 'supplied' AS origin, code,
    CASE digit WHEN '1' THEN 'C' WHEN '2' THEN 'D' WHEN '3' THEN 'I' WHEN '4' THEN 'R' END
        AS charge_kind,
    if(digit IN ('2', '4'), -amount, amount) AS amount
FROM sent SEMI JOIN items USING (kind, item_id)
UNION ALL
SELECT kind, item_id, 'default', code, if(code = 'IVA', 'I', 'C'), amount
FROM own
WHERE code = 'TAR' OR amount >= 0
UNION ALL
SELECT kind, item_id, 'schedule', e.code, e.kind, e.amount
FROM scheduled
WHERE e.code NOT IN ('TAR', 'IVA', 'TUA', 'CMB', 'OTR')
