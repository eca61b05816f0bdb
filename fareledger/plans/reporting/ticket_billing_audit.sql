WITH rebilled AS (
    SELECT request_id, trim(unnest(string_split(rebills, ',')), ' ') AS target FROM invoice_requests
), lines AS (
    SELECT request_id, unnest(line_items) AS l
    FROM invoice_requests r
    WHERE NOT EXISTS (
        FROM rebilled b
        WHERE b.target = r.doc_ref AND b.target <> '' AND b.request_id <> r.request_id
    )
), billed AS (
    SELECT trim(l.ticket_number, ' ') AS number, count(*) AS n_lines,
        min(request_id) AS first_request_id, sum(l.amount) AS amount
    FROM lines WHERE l.kind = 'ticket' GROUP BY 1
), sold AS (
    SELECT trim(ticket_number, ' ') AS number, count(*) AS n_tickets,
        bool_and(voided IS TRUE) AS all_void, bool_or(used IS TRUE) AS any_used,
        bool_or(used IS TRUE AND voided IS NOT TRUE) AS any_owed
    FROM tickets GROUP BY 1
)
SELECT number AS ticket_number,
    CASE WHEN n_tickets IS NULL THEN 'no_ticket'
        WHEN n_lines > 0 AND all_void THEN 'void_invoiced'
        WHEN n_lines > 1 THEN 'invoiced_twice'
        WHEN n_lines = 1 AND NOT any_used THEN 'still_open'
        WHEN n_lines IS NULL AND any_owed THEN 'not_invoiced' END AS state,
    coalesce(n_tickets, 0) AS ticket_count, coalesce(n_lines, 0) AS line_count, first_request_id,
    coalesce(amount, 0)::DECIMAL(29, 4) AS invoiced
FROM sold FULL JOIN billed USING (number)
WHERE number <> '' AND state IS NOT NULL
