WITH RECURSIVE draws AS MATERIALIZED (
    SELECT request_id, client, trim(contract) <> '' AS has_contract,
        if(has_contract, list_position([c.code FOR c IN a.contracts], contract), NULL) AS entry,
        if(a.profile.credit_check, a.profile.credit_limit, NULL) AS credit_limit,
        coalesce(list_sum([l.credit FOR l IN line_items]), 0)::DECIMAL(19, 4) AS credit,
        coalesce(list_sum([coalesce(l.amount, 0) + coalesce(l.vat, 0) FOR l IN line_items]), 0)
            ::DECIMAL(19, 4) AS total,
        row_number() OVER (PARTITION BY client ORDER BY requested_at, request_id) AS turn
    FROM invoice_requests JOIN client_accounts a USING (client)
), walk AS (
    SELECT client, 0::BIGINT AS turn, '' AS status,
        coalesce(profile.balance, 0)::DECIMAL(29, 4) AS balance,
        [coalesce(c.remaining, 0)::DECIMAL(29, 4) FOR c IN contracts] AS budgets
    FROM client_accounts
    UNION ALL
    SELECT client, turn, verdict, balance + if(verdict = 'accepted', credit, 0),
        [budget - if(verdict = 'accepted' AND place = entry, total, 0) FOR budget, place IN budgets]
    FROM (
        SELECT d.*, w.balance, w.budgets,
            CASE
                WHEN w.balance + d.credit > d.credit_limit THEN 'credit'
                WHEN d.has_contract AND d.entry IS NULL THEN 'unknown'
                WHEN d.total > w.budgets[d.entry] THEN 'budget'
                ELSE 'accepted'
            END AS verdict
        FROM walk w JOIN draws d ON d.client = w.client AND d.turn = w.turn + 1
    )
)
SELECT request_id, client, credit, total, status, balance AS balance_after
FROM draws JOIN walk USING (client, turn)
