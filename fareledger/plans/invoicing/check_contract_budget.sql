WITH RECURSIVE draws AS MATERIALIZED (
    SELECT request_id, r.client, contract,
        [c FOR c IN a.contracts IF c.code = contract][1] AS entry,
        coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
            ::DECIMAL(19, 4) AS total,
        row_number() OVER (PARTITION BY r.client, contract ORDER BY requested_at, request_id)
            AS turn
    FROM invoice_requests r LEFT JOIN client_accounts a USING (client)
    WHERE trim(contract) <> ''
), walk AS (
    SELECT client, contract, 0::BIGINT AS turn, '' AS status,
        coalesce(entry.remaining, 0)::DECIMAL(29, 4) AS remaining
    FROM draws
    WHERE turn = 1 AND entry IS NOT NULL
    UNION ALL
    SELECT d.client, d.contract, d.turn, if(total > remaining, 'rejected', 'accepted'),
        remaining - if(total > remaining, 0, total)
    FROM walk w JOIN draws d ON d.client = w.client AND d.contract = w.contract
        AND d.turn = w.turn + 1
)
SELECT request_id, client, contract, total, coalesce(status, 'unknown') AS status,
    remaining AS remaining_after
FROM draws LEFT JOIN walk USING (client, contract, turn)
