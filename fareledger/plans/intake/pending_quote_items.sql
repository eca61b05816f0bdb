WITH pending AS (
    SELECT s.*, b.locator, if(trim(b.client_tax_id) <> '', b.client_tax_id, b.client) AS tax_id
    FROM booked_services s
    JOIN bookings b USING (booking_id)
    WHERE NOT s.used AND NOT s.voided
        AND b.booking_id IN (SELECT booking_id FROM billing_queue)
        AND b.gds::VARCHAR IN (SELECT code FROM master_data WHERE kind = 'GDS' AND enabled)
), quoted AS (
    SELECT 'car' AS kind, service_id, locator, car.pickup AS begins_at, car.dropoff AS ends_at,
        car.city, NULL::INTEGER AS nights, NULL::INTEGER AS rooms, tax_id,
        if(trim(provider) <> '', provider, '') AS provider, fare,
        concat_ws(', ', 'Car rental', 'pickup ' || car.pickup, 'dropoff ' || car.dropoff)
            AS description
    FROM pending
    WHERE car IS NOT NULL
    UNION ALL
    SELECT 'hotel', service_id, locator, stay.check_in, stay.check_out, stay.city, stay.nights,
        stay.rooms, tax_id, coalesce(if(trim(s.provider) <> '', s.provider, h.provider), ''), fare,
        concat_ws(', ', 'Hotel', 'nights ' || stay.nights, 'rooms ' || stay.rooms,
            'arrival ' || stay.check_in)
    FROM pending s
    LEFT JOIN master_data h ON h.kind = 'HOTEL' AND h.code = s.stay.hotel
    WHERE stay IS NOT NULL
)
SELECT q.* EXCLUDE (fare, description), coalesce(p.name, '') AS provider_name, fare, description
FROM quoted q
LEFT JOIN master_data p ON p.kind = 'PROVIDER' AND p.code = q.provider
