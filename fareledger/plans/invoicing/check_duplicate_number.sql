WITH brought AS (
    SELECT *,
        first(request_id) OVER (
            PARTITION BY source, series, doc_number ORDER BY requested_at, request_id
        ) AS first_request_id,
        EXISTS (
            SELECT 1 FROM offices o
            WHERE o.source = r.source AND o.series = r.series AND o.last_number >= r.doc_number
        ) AS counted
    FROM invoice_requests r
    WHERE source IS NOT NULL AND series IS NOT NULL AND doc_number IS NOT NULL
)
SELECT request_id, source, series, doc_number, if(counted, 'issued', 'repeated') AS reason,
    first_request_id
FROM brought
WHERE counted OR first_request_id <> request_id
