WITH air AS (
    SELECT t.ticket_id, t.method, t.card1,
        CASE
            WHEN t.scope IS NOT NULL THEN t.scope
            WHEN upper(trim(t.airline)) IN ('A0', 'F0', 'L0') AND (
                b.gds = 2 AND trim(t.penalty_code) <> '' OR b.gds = 1 AND t.ticket_type = 'EMD'
            ) THEN 1
            ELSE b.scope
        END AS scope
    FROM tickets t JOIN bookings b USING (booking_id)
), land AS (
    SELECT s.service_id, s.concept, s.service_type,
        coalesce(nullif(s.scope, 0), nullif(b.scope, 0), 1) AS scope
    FROM booked_services s JOIN bookings b USING (booking_id)
)
SELECT 'air' AS kind, ticket_id AS item_id, scope, if(scope = 2, 'TKI', 'TKN') AS concept,
    CASE WHEN trim(method) <> '' THEN method WHEN trim(card1.card_type) <> '' THEN 'TC'
        ELSE 'EFE' END AS method,
    NULL::VARCHAR AS service_type
FROM air
UNION ALL
SELECT 'service', service_id, scope, if(trim(concept) <> '', concept, 'GEN'), NULL,
    CASE WHEN scope = 2 THEN 'ABROAD' WHEN trim(service_type) <> '' THEN service_type
        ELSE 'GEN1' END
FROM land
