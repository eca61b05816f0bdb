WITH due AS (
    SELECT request_id, requested_at, branch, o.fiscal_prefix, o.last_fiscal,
        if(trim(receipt_type) <> '', receipt_type, '01') AS receipt_type
    FROM invoice_requests
    JOIN offices o ON o.office = branch
    LEFT JOIN client_accounts a USING (client)
    WHERE o.fiscal_prefix IS NOT NULL AND a.no_fiscal_number IS NOT TRUE
)
SELECT request_id, branch, receipt_type,
    coalesce(last_fiscal, 0)
        + row_number() OVER (PARTITION BY branch, receipt_type ORDER BY requested_at, request_id)
        AS fiscal_seq,
    left(fiscal_prefix, 7) || receipt_type || repeat('0', 8 - length(fiscal_seq::VARCHAR))
        || fiscal_seq AS fiscal_number
FROM due
