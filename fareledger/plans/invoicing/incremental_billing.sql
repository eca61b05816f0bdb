WITH RECURSIVE billable AS (
    SELECT b.booking_id, a.client AS account,
        if(a.profile.credit_check, a.profile.credit_limit, NULL) AS credit_limit,
        sum(coalesce(fare_credit, 0) + coalesce(vat_credit, 0) + coalesce(other_credit, 0))
            ::DECIMAL(19, 4) AS credit
    FROM tickets t
    JOIN bookings b USING (booking_id)
    LEFT JOIN client_accounts by_code ON by_code.client = upper(trim(b.client))
    LEFT JOIN client_accounts a ON a.client = coalesce(by_code.client, upper(trim(b.client_tax_id)))
    WHERE NOT t.used AND NOT t.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.booking_id IN (SELECT booking_id FROM flight_segments)
        AND (a.profile IS NULL OR a.profile.opt_out = false)
    GROUP BY 1, 2, 3
), arrivals AS (
    SELECT DISTINCT booking_id,
        CASE WHEN queued_at < '2025-01-01' THEN 1 WHEN queued_at < '2025-04-01' THEN 2 ELSE 3 END
            AS cycle
    FROM billing_queue
), checked AS MATERIALIZED (
    SELECT cycle, i.*,
        CASE
            WHEN branch.office IS NULL OR trim(b.branch) <> '' AND trim(b.implant) <> ''
                AND implant.parent IS DISTINCT FROM b.branch THEN 'office'
            WHEN coalesce(trim(b.seller), '') = '' THEN 'seller'
        END AS fault,
        coalesce(branch_delegate.office, implant_delegate.office, implant.office, branch.office)
            AS counter,
        if(fault IS NULL AND credit_limit IS NOT NULL,
            row_number() OVER (PARTITION BY account, fault ORDER BY cycle, booking_id), NULL)
                AS turn
    FROM arrivals
    JOIN billable i USING (booking_id)
    JOIN bookings b USING (booking_id)
    LEFT JOIN offices branch ON branch.office = if(trim(b.branch) <> '', b.branch, 'OFP')
    LEFT JOIN offices implant ON implant.office = if(trim(b.branch) <> '', b.implant, NULL)
    LEFT JOIN offices branch_delegate ON branch_delegate.office = branch.delegate
    LEFT JOIN offices implant_delegate ON implant_delegate.office = implant.delegate
), walk AS (
    SELECT client AS account, 0::BIGINT AS turn, false AS refused, []::BIGINT[] AS invoiced,
        coalesce(profile.balance, 0)::DECIMAL(29, 4) AS balance
    FROM client_accounts
    UNION ALL
    SELECT c.account, c.turn,
        list_contains(w.invoiced, c.booking_id) OR w.balance + c.credit > c.credit_limit AS skipped,
        if(skipped, w.invoiced, list_append(w.invoiced, c.booking_id)),
        w.balance + if(skipped, 0, c.credit)
    FROM walk w JOIN checked c ON c.account = w.account AND c.turn = w.turn + 1
), attempts AS (
    SELECT c.*, coalesce(fault, if(refused, 'credit', 'issued')) AS status
    FROM checked c LEFT JOIN walk USING (account, turn)
    QUALIFY cycle <= min(if(status = 'issued', cycle, 3)) OVER (PARTITION BY booking_id)
)
SELECT cycle, booking_id, credit, status, o.office,
    o.last_number + row_number() OVER (PARTITION BY o.office ORDER BY cycle, booking_id)
        AS invoice_number
FROM attempts
LEFT JOIN offices o ON o.office = if(status = 'issued', counter, NULL)
