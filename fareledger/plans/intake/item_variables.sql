WITH listed AS (
    SELECT 'air' AS kind, ticket_id AS item_id, unnest(variables) AS v FROM tickets
    UNION ALL
    SELECT 'service', service_id, unnest(variables) FROM booked_services
)
SELECT DISTINCT kind, item_id, v.name AS variable, v.content
FROM listed
WHERE trim(v.content) <> ''
    AND v.name IN (SELECT code FROM master_data m WHERE m.kind = 'VARIABLE' AND m.var_type = 2)
