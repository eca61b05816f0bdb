WITH items AS (
    SELECT 'air' AS kind, ticket_id AS item_id, fare, fare_cash, fare_credit, vat, vat_cash,
        vat_credit, coalesce(airport_tax, 0) AS tua, coalesce(fuel, 0) AS cmb,
        coalesce(other, 0) - if(tua >= 0 AND cmb >= 0 AND coalesce(other, 0) >= 0, tua + cmb, 0)
            AS otr
    FROM tickets
    UNION ALL
    SELECT 'service', service_id, fare, fare_cash, fare_credit, vat, vat_cash, vat_credit,
        NULL, NULL, other
    FROM booked_services
), surcharges AS (
    SELECT *, unnest(['TUA', 'CMB', 'OTR']) AS code, unnest([tua, cmb, otr]) AS amount FROM items
), split AS (
    -- Whole numbers, because DuckDB divides decimals in floating point.
    SELECT *, (amount * 10000)::HUGEINT * (coalesce(fare_cash, 0) * 10000)::HUGEINT AS n,
        (fare * 10000)::HUGEINT AS d,
        CASE WHEN fare > 0 THEN sign(n) * ((2 * abs(n) + d) // (2 * d))::DECIMAL(28, 0) * 0.0001
            WHEN vat_cash > 0 THEN amount ELSE 0 END::DECIMAL(19, 4) AS cash
    FROM surcharges
    WHERE amount >= 0
)
SELECT kind, item_id, 'TAR' AS code, fare AS amount, fare_cash AS cash, fare_credit AS credit
FROM items
UNION ALL
SELECT kind, item_id, 'IVA', vat, vat_cash, vat_credit FROM items WHERE vat >= 0
UNION ALL
SELECT kind, item_id, code, amount::DECIMAL(19, 4), cash, (amount - cash)::DECIMAL(19, 4) FROM split
