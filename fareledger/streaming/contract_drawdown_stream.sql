WITH draws AS (
    SELECT client, contract, requested_at,
        [c FOR c IN a.contracts IF c.code = contract][1] AS entry,
        coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
            AS total
    FROM invoice_requests JOIN client_accounts a USING (client)
)
SELECT client, contract, coalesce(entry.remaining, 0) AS budget, count(*) AS request_count,
    sum(total)::DECIMAL(29, 4) AS demanded, max(requested_at) AS last_at,
    CASE WHEN demanded > budget THEN 'over' WHEN demanded >= budget * 0.8 THEN 'near' ELSE 'ok' END
        AS alert
FROM draws
WHERE entry IS NOT NULL
GROUP BY 1, 2, 3
