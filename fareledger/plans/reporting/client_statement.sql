SELECT request_id, client, currency, row_number() OVER account AS entry_no,
    coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
        ::DECIMAL(19, 4) AS billed,
    coalesce(list_sum([r.amount FOR r IN receipts]), 0)::DECIMAL(19, 4) AS received,
    (sum(billed - received) OVER account)::DECIMAL(29, 4) AS open_after
FROM invoice_requests
WHERE client IS NOT NULL
WINDOW account AS (PARTITION BY client, currency ORDER BY requested_at, request_id)
