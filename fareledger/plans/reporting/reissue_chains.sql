WITH RECURSIVE parents AS MATERIALIZED (
    SELECT t.ticket_id, coalesce(t.fare, 0)::DECIMAL(29, 4) AS fare, min(p.ticket_id) AS parent
    FROM tickets t
    LEFT JOIN tickets p ON trim(p.ticket_number) = nullif(trim(t.reissue_of), '')
    GROUP BY t.ticket_id, t.fare
), walk AS (
    SELECT ticket_id, [ticket_id] AS visited, parent, fare FROM parents
    UNION ALL
    SELECT w.ticket_id, list_append(w.visited, p.ticket_id), p.parent, w.fare + p.fare
    FROM walk w JOIN parents p ON p.ticket_id = w.parent
    WHERE NOT list_contains(w.visited, p.ticket_id)
)
SELECT t.ticket_id, w.visited[-1] AS root_ticket_id, (len(w.visited) - 1)::INTEGER AS depth,
    w.fare AS chain_fare, w.ticket_id IS NULL AS circular
FROM tickets t
LEFT JOIN walk w ON w.ticket_id = t.ticket_id AND w.parent IS NULL
WHERE trim(t.reissue_of) <> ''
