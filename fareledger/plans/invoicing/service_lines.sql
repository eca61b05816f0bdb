WITH pending AS (
    SELECT s.service_id, b.locator, s.fare, s.stay,
        [p FOR p IN [s.provider, h.provider] IF trim(p) <> ''][1] AS provider,
        nullif(trim(replace(s.last_name, chr(9), '')), '') AS last_name,
        nullif(trim(replace(s.first_name, chr(9), '')), '') AS first_name
    FROM booked_services s
    JOIN bookings b USING (booking_id)
    LEFT JOIN master_data h ON h.kind = 'HOTEL' AND h.code = s.stay.hotel
    WHERE NOT s.used AND NOT s.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.gds::VARCHAR IN (SELECT code FROM master_data WHERE kind = 'GDS' AND enabled)
)
SELECT service_id, locator, s.provider, p.name AS provider_name, p.provider_type,
    fare AS provider_amount, nullif(concat_ws(' ', last_name, first_name), '') AS passenger,
    coalesce(stay.check_in, TIMESTAMP '2025-07-01') AS begins_at,
    coalesce(stay.check_out, TIMESTAMP '2025-07-01') AS ends_at
FROM pending s
LEFT JOIN master_data p ON p.kind = 'PROVIDER' AND p.code = s.provider
