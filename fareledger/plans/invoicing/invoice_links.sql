WITH links AS (
    SELECT request_id, 'rebill' AS link, trim(unnest(string_split(rebills, ','))) AS target
    FROM invoice_requests
    UNION
    SELECT request_id, 'quote', trim(unnest(string_split(quotes, ','))) FROM invoice_requests
)
SELECT *,
    coalesce(if(link = 'rebill',
        target IN (SELECT doc_ref FROM invoice_requests),
        target IN (SELECT quotation.code FROM bookings)
    ), false) AS found
FROM links
WHERE target <> ''
