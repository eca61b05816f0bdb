WITH airlines AS (SELECT * FROM master_data WHERE kind = 'AIRLINE'),
sold AS (
    SELECT
        coalesce(
            (SELECT min(code) FROM airlines WHERE code = upper(trim(t.airline))),
            (SELECT min(code) FROM airlines WHERE alt_code = upper(trim(t.airline))),
            'UNKNOWN'
        ) AS airline,
        date_trunc('month', b.booked_at)::DATE AS month, currency,
        coalesce(fare, 0) + coalesce(vat, 0) + coalesce(other, 0) AS sale,
        coalesce(fare_cash, 0) + coalesce(vat_cash, 0) + coalesce(other_cash, 0) AS in_cash,
        coalesce(fare_credit, 0) + coalesce(vat_credit, 0) + coalesce(other_credit, 0) AS on_credit,
        coalesce(commission, 0) AS earned
    FROM tickets t JOIN bookings b USING (booking_id)
    WHERE NOT voided AND b.booked_at IS NOT NULL
)
SELECT airline, month, currency, count(*) AS ticket_count,
    sum(sale)::DECIMAL(29, 4) AS sales,
    sum(in_cash)::DECIMAL(29, 4) AS cash,
    sum(on_credit)::DECIMAL(29, 4) AS credit,
    sum(earned)::DECIMAL(29, 4) AS commission,
    sum(in_cash - earned)::DECIMAL(29, 4) AS to_remit
FROM sold
GROUP BY airline, month, currency
