WITH listed AS (
    SELECT client, unnest(alerts) AS alert, generate_subscripts(alerts, 1)::INTEGER AS alert_no
    FROM client_accounts
)
SELECT a.client, alert_no, alert.entity, alert.doc_ref, r.request_id,
    if(r.request_id IS NULL, alert.processed, true) AS processed,
    r.request_id IS NOT NULL AND alert.processed IS NOT TRUE AS changed
FROM listed a
LEFT JOIN invoice_requests r
    ON r.doc_ref = alert.doc_ref AND alert.entity = if(r.invoice_type = 'RM', 25, 24)
QUALIFY row_number() OVER (PARTITION BY a.client, alert_no ORDER BY r.request_id) = 1
