WITH lines AS (
    SELECT * FROM (SELECT request_id, unnest(line_items) AS l FROM invoice_requests)
    WHERE l.kind = 'service'
), faults AS (
    SELECT request_id, 'provider' AS rule, l.provider AS culprit
    FROM lines
    WHERE trim(l.provider) <> ''
        AND l.provider NOT IN (SELECT code FROM master_data WHERE kind = 'PROVIDER')
    UNION ALL
    SELECT request_id, 'parent', l.concept
    FROM lines
    WHERE l.parent_line IS NULL
        AND l.concept IN (SELECT code FROM master_data WHERE kind = 'CONCEPT' AND needs_parent)
)
SELECT request_id, rule, count(*) AS line_count,
    string_agg(DISTINCT culprit, ',' ORDER BY culprit) AS detail
FROM faults
GROUP BY request_id, rule
