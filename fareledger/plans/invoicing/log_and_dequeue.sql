WITH outcomes AS (
    SELECT booking_id,
        bool_or(coalesce(trim(seller), '') = '' OR coalesce(len(line_items), 0) = 0) AS failed
    FROM invoice_requests
    GROUP BY booking_id
), unfinished AS (
    SELECT booking_id FROM tickets WHERE NOT used AND NOT voided
    UNION
    SELECT booking_id FROM booked_services WHERE NOT used AND NOT voided
)
SELECT q.*
FROM billing_queue q LEFT JOIN outcomes o USING (booking_id)
WHERE o.failed IS NULL OR NOT o.failed AND q.booking_id IN (FROM unfinished)
