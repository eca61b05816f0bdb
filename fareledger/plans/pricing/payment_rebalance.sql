WITH dues AS (
    SELECT ticket_id, service_id, sum(if(kind IN ('2', '4'), -amount, amount)) AS due
    FROM booking_charges
    WHERE ticket_id IS NOT NULL OR service_id IS NOT NULL
    GROUP BY ticket_id, service_id
    HAVING bool_or(amount <> 0)
), adjusted AS (
    SELECT payment_id, coalesce(amount, 0) AS stored,
        CASE WHEN due IS NOT NULL
            AND row_number() OVER (item ORDER BY seq NULLS FIRST, payment_id) = 1
            THEN due - sum(coalesce(amount, 0)) OVER item ELSE 0 END::DECIMAL(19, 4) AS adjustment
    FROM booking_payments p
    LEFT JOIN dues d
        ON d.ticket_id IS NOT DISTINCT FROM p.ticket_id
        AND d.service_id IS NOT DISTINCT FROM p.service_id
    WINDOW item AS (PARTITION BY p.ticket_id, p.service_id)
)
SELECT payment_id, adjustment, (stored + adjustment)::DECIMAL(19, 4) AS amount FROM adjusted
