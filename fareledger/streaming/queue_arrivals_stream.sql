WITH arrivals AS (
    SELECT queued_at::DATE AS day, if(trim(branch) <> '', branch, 'OFP') AS branch, booking_id,
        count(*) AS copies
    FROM billing_queue
    GROUP BY 1, 2, 3
), pending AS (
    SELECT booking_id, count(*) AS due FROM tickets WHERE NOT used
        AND NOT voided GROUP BY booking_id
)
SELECT day, branch, sum(copies)::BIGINT AS deliveries, count(*) AS booking_count,
    count(*) FILTER (booking_id NOT IN (SELECT booking_id FROM bookings)) AS unknown_bookings,
    coalesce(sum(due), 0)::BIGINT AS pending_tickets
FROM arrivals LEFT JOIN pending USING (booking_id)
GROUP BY day, branch
