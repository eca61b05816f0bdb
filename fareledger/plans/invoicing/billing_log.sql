WITH files AS (
    SELECT booking_id, list(file_name ORDER BY queued_at DESC, file_name DESC)[1] AS file_name
    FROM billing_queue
    GROUP BY booking_id
), outcomes AS (
    SELECT *,
        concat_ws('; ',
            CASE WHEN coalesce(trim(seller), '') = '' THEN 'the seller is missing' END,
            CASE WHEN coalesce(len(line_items), 0) = 0 THEN 'the invoice has no lines' END
        ) AS faults
    FROM invoice_requests
)
SELECT request_id, branch, booking_id, agent, requested_at AS logged_at,
    if(faults = '', 'invoice issued', faults) AS message, faults <> '' AS error, file_name
FROM outcomes LEFT JOIN files USING (booking_id)
