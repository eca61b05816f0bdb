WITH lines AS (
    SELECT request_id, client, unnest(line_items) AS l,
        generate_subscripts(line_items, 1) AS line_no
    FROM invoice_requests
), demands AS (SELECT client, unnest(required) AS r FROM client_accounts)
SELECT DISTINCT request_id, line_no::INTEGER AS line_no, r.name AS variable, l.kind
FROM lines JOIN demands USING (client)
WHERE r.kind = l.kind AND r.name IS NOT NULL
    AND coalesce(len([v FOR v IN l.variables IF v.name = r.name AND trim(v.content) <> '']), 0) = 0
