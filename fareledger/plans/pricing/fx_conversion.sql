WITH quotes AS (
    SELECT code, unnest(rates) AS quote, generate_subscripts(rates, 1) AS place
    FROM master_data
    WHERE kind = 'CURRENCY' AND code <> 'LOC'
)
SELECT t.ticket_id, t.currency, quote.valid_from AS rate_date,
    if(t.currency = 'LOC', 1, quote.rate) AS rate,
    round(t.fare * rate, 2)::DECIMAL(19, 4) AS local_fare
FROM tickets t
LEFT JOIN bookings b USING (booking_id)
LEFT JOIN quotes q
    ON q.code = t.currency AND quote.rate IS NOT NULL AND quote.valid_from <= b.booked_at::DATE
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY quote.valid_from DESC, place DESC) = 1
