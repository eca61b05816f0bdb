WITH rebilled AS (
    SELECT request_id, trim(unnest(string_split(rebills, ',')), ' ') AS target FROM invoice_requests
), balances AS (
    SELECT request_id, requested_at, client, currency,
        CASE WHEN EXISTS (
                SELECT 1 FROM rebilled other
                WHERE target = r.doc_ref AND target <> '' AND other.request_id <> r.request_id
            ) THEN 0
            ELSE coalesce(
                list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
        END - coalesce(list_sum([x.amount FOR x IN receipts]), 0) AS balance
    FROM invoice_requests r
    WHERE client IS NOT NULL
), paid AS (
    SELECT *, DATE '2025-07-01' - requested_at::DATE AS age_days,
        least(balance, greatest(0, sum(greatest(-balance, 0)) OVER debtor
            - sum(greatest(balance, 0)) OVER (debtor ORDER BY requested_at, request_id)
            + balance)) AS applied
    FROM balances
    WINDOW debtor AS (PARTITION BY client, currency)
)
SELECT request_id, client, currency, balance::DECIMAL(29, 4) AS balance,
    applied::DECIMAL(29, 4) AS applied, (balance - applied)::DECIMAL(29, 4) AS open_amount,
    age_days::INTEGER AS age_days,
    CASE WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 60 THEN '31-60'
        WHEN age_days <= 90 THEN '61-90' ELSE 'older' END AS bucket
FROM paid
WHERE balance > applied
