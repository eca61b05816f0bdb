WITH lines AS (
    SELECT request_id, coalesce(l.concept, '') AS concept, coalesce(l.amount, 0) AS amount,
        coalesce(l.vat, 0) AS vat, coalesce(l.credit, 0) AS credit
    FROM (SELECT request_id, unnest(line_items) AS l FROM invoice_requests)
), posted AS (
    SELECT request_id, branch, currency, requested_at::DATE AS posted_on,
        CASE WHEN currency = 'LOC' THEN 1 WHEN fx_rate > 0 THEN fx_rate END AS rate
    FROM invoice_requests
    WHERE skip_posting IS NOT TRUE AND rate IS NOT NULL
        AND request_id IN (SELECT request_id FROM lines GROUP BY 1 HAVING sum(amount + vat) <> 0)
), postings AS (
    SELECT request_id, 'sales' AS account, concept, -sum(amount) AS amount FROM lines GROUP BY ALL
    UNION ALL SELECT request_id, 'vat', '', -sum(vat) FROM lines GROUP BY 1
    UNION ALL SELECT request_id, 'receivable', '', sum(credit) FROM lines GROUP BY 1
    UNION ALL SELECT request_id, 'cash', '', sum(amount + vat - credit) FROM lines GROUP BY 1
), converted AS (
    SELECT postings.*, round(amount * rate, 2) AS local_amount
    FROM postings JOIN posted USING (request_id)
), balanced AS (
    FROM converted
    UNION ALL SELECT request_id, 'rounding', '', 0, -sum(local_amount) FROM converted GROUP BY 1
)
SELECT request_id, account, concept, branch, currency, posted_on, amount::DECIMAL(29, 4) AS amount,
    local_amount::DECIMAL(29, 4) AS local_amount
FROM balanced JOIN posted USING (request_id)
WHERE amount <> 0 OR local_amount <> 0
