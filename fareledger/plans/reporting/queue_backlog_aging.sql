WITH ages AS (
    SELECT booking_id, DATE '2025-07-01' - min(queued_at)::DATE AS days
    FROM billing_queue
    GROUP BY booking_id
)
SELECT if(trim(b.branch) <> '', b.branch, 'OFP') AS branch, currency,
    CASE WHEN days IS NULL THEN 'not_queued' WHEN days <= 7 THEN 'week' WHEN days <= 30 THEN 'month'
        WHEN days <= 90 THEN 'quarter' ELSE 'older' END AS bucket,
    count(DISTINCT booking_id) AS booking_count, count(*) AS ticket_count,
    coalesce(sum(fare), 0)::DECIMAL(29, 4) AS fare
FROM tickets
JOIN bookings b USING (booking_id)
LEFT JOIN ages USING (booking_id)
WHERE NOT used AND NOT voided
GROUP BY 1, 2, 3
