WITH matched AS (
    SELECT s.service_id, s.commission, r.fee_concept, r.fee_currency, r.amount AS fixed, r.rate,
        r.base, r.bands,
        coalesce(s.fare, 0) + if(r.base = 0, 0, coalesce(s.vat, 0) + coalesce(s.other, 0)) AS basis,
        [p.amount FOR p IN a.prices
            IF p.concept = r.fee_concept AND p.amount <> 0 AND NOT p.inactive][1] AS agreed
    FROM booked_services s
    JOIN bookings b USING (booking_id)
    JOIN fee_rules r ON r.item_concept = s.concept
    LEFT JOIN client_accounts a ON a.client = r.client
    WHERE r.active AND trim(concat(r.airline, r.tour_code, r.method)) = ''
        AND (r.scope IS NULL OR r.scope IN (3, b.scope))
        AND (coalesce(trim(r.service_type), '') = '' OR r.service_type = s.service_type)
        AND (coalesce(trim(r.currency), '') = '' OR r.currency = s.currency)
        AND (coalesce(trim(r.branch), '') = '' OR r.branch = b.branch)
        AND (coalesce(trim(r.implant), '') = '' OR r.implant = b.implant)
        AND (coalesce(trim(r.client), '') = '' OR r.client = upper(trim(b.client)))
)
SELECT service_id, fee_concept, fee_currency,
    round(coalesce(CASE
        WHEN agreed IS NOT NULL THEN agreed
        WHEN fixed > 0 THEN fixed
        WHEN base = 2 THEN commission
        WHEN rate > 0 THEN basis * rate * 0.01
        WHEN base IN (0, 1) THEN [x.amount FOR x IN bands IF x.above < basis
            AND basis <= x.up_to][1]
    END, 0), 2)::DECIMAL(19, 4) AS amount,
    count(*) AS line_count
FROM matched
GROUP BY 1, 2, 3, 4
