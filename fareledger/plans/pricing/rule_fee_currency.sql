WITH quotes AS (
    SELECT code, unnest(rates) AS quote, generate_subscripts(rates, 1) AS place
    FROM master_data
    WHERE kind = 'CURRENCY'
), day_rates AS (
    SELECT code, first(quote.rate ORDER BY quote.valid_from DESC, place DESC) AS rate
    FROM quotes
    WHERE quote.rate IS NOT NULL AND quote.valid_from <= DATE '2025-06-29'
    GROUP BY code
), rated AS (
    SELECT t.ticket_id, r.line_id, r.amount,
        if(t.currency <> r.fee_currency AND r.fee_currency <> 'LOC', d.rate, 1) AS rate,
        if(t.currency <> r.fee_currency AND t.currency <> 'LOC' AND b.fx_rate <> 0, b.fx_rate, 1)
            AS booking_rate
    FROM tickets t
    JOIN bookings b USING (booking_id)
    JOIN fee_rules r
        ON r.client = upper(trim(b.client)) AND r.item_concept = if(b.scope = 2, 'TKI', 'TKN')
    LEFT JOIN day_rates d ON d.code = r.fee_currency
    WHERE r.active AND r.amount > 0 AND trim(r.client) <> ''
), scaled AS (
    -- Whole numbers, because DuckDB divides decimals in floating point.
    SELECT *, (round(amount * rate, 2) * 1000000)::HUGEINT AS n,
        (booking_rate * 10000)::HUGEINT AS d
    FROM rated
)
SELECT ticket_id, line_id, rate,
    (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))::DECIMAL(30, 0) * 0.01)
        ::DECIMAL(19, 4) AS fee
FROM scaled
