WITH RECURSIVE draws AS MATERIALIZED (
    SELECT request_id, client, a.profile.credit_limit,
        coalesce(list_sum([l.credit FOR l IN line_items]), 0)::DECIMAL(19, 4) AS credit,
        row_number() OVER (PARTITION BY client ORDER BY requested_at, request_id) AS turn
    FROM invoice_requests JOIN client_accounts a USING (client)
    WHERE a.profile.credit_check
), walk AS (
    SELECT client, 0::BIGINT AS turn, true AS accepted,
        coalesce(profile.balance, 0)::DECIMAL(29, 4) AS balance
    FROM client_accounts
    UNION ALL
    SELECT d.client, d.turn, coalesce(w.balance + d.credit <= d.credit_limit, true) AS fits,
        w.balance + if(fits, d.credit, 0)
    FROM walk w JOIN draws d ON d.client = w.client AND d.turn = w.turn + 1
)
SELECT request_id, client, credit, accepted, balance AS balance_after
FROM draws JOIN walk USING (client, turn)
