WITH copies AS (
    SELECT ticket_id, booking_id, used, fare, trim(ticket_number) AS number,
        first(ticket_id) OVER (PARTITION BY number ORDER BY used IS NOT TRUE, ticket_id) AS kept
    FROM tickets
    WHERE NOT voided AND number <> ''
)
SELECT number AS ticket_number, count(*) AS copies, count(DISTINCT booking_id) AS booking_count,
    kept AS keep_ticket_id,
    count(*) FILTER (NOT used AND ticket_id <> kept) AS at_risk,
    coalesce(sum(fare) FILTER (NOT used AND ticket_id <> kept), 0)::DECIMAL(29, 4) AS fare_at_risk
FROM copies
GROUP BY number, kept
HAVING count(*) > 1
