WITH pairs AS (
    SELECT DISTINCT s.concept, upper(trim(b.client)) AS client
    FROM booked_services s JOIN bookings b USING (booking_id)
), terms AS (
    SELECT k.concept, k.client, c.schedule AS own, f.schedule AS fiscal, a.discounts,
        [p.amount FOR p IN a.prices
            IF p.concept = k.concept AND p.amount <> 0 AND NOT p.inactive][1] AS price
    FROM pairs k
    JOIN master_data c ON c.kind = 'CONCEPT' AND c.code = k.concept
    JOIN client_accounts a ON a.client = k.client
    LEFT JOIN master_data f ON f.kind = 'FISCAL'
        AND f.code = a.company_type || '/' || c.concept_type
), own AS (
    SELECT concept, client, price, unnest(own, recursive := true) FROM terms
), fiscal AS (
    SELECT * FROM (SELECT concept, client, unnest(fiscal, recursive := true) FROM terms)
    WHERE kind IN ('C', 'D', 'I', 'R')
), granted AS (
    SELECT concept, client, d.code, d.rate, d.amount
    FROM (SELECT concept, client, unnest(discounts) AS d FROM terms)
    WHERE d.concept IS NULL OR d.concept = concept
), merged AS (
    SELECT concept, client, 'concept' AS origin, code, kind, parent_code, seq, rate,
        CASE
            WHEN price IS NULL THEN amount
            WHEN code = 'TAR' THEN price
            WHEN kind IN ('I', 'R') AND parent_code = 'TAR' AND rate > 0
                THEN round(price * rate * 0.01, 4)
            ELSE amount
        END::DECIMAL(19, 4) AS amount
    FROM own o
    WHERE NOT EXISTS (
        SELECT 1 FROM fiscal f
        WHERE f.concept = o.concept AND f.client = o.client AND o.kind IN ('C', 'D', 'I', 'R')
            AND (f.kind IN ('C', 'D')) = (o.kind IN ('C', 'D'))
    ) AND NOT EXISTS (
        SELECT 1 FROM granted g
        WHERE g.concept = o.concept AND g.client = o.client AND g.code = o.code
            AND o.kind IN ('C', 'D')
    )
    UNION
    SELECT concept, client, 'fiscal', code, kind, parent_code, seq, rate, amount FROM fiscal
    UNION
    SELECT concept, client, 'discount', code, 'D', NULL, 999, rate, amount FROM granted
)
SELECT * FROM merged WHERE code IS NOT NULL
