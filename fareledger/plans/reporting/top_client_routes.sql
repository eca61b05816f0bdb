WITH by_carrier AS (
    SELECT upper(trim(b.client)) AS client, least(origin, destination) AS airport_a,
        greatest(origin, destination) AS airport_b, carrier, count(*) AS flown
    FROM bookings b
    JOIN tickets USING (booking_id)
    JOIN flight_segments USING (booking_id)
    WHERE trim(b.client) <> '' AND NOT voided AND origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT client,
    row_number() OVER (PARTITION BY client ORDER BY sum(flown) DESC, airport_a, airport_b)::INTEGER
        AS place,
    airport_a, airport_b, sum(flown)::BIGINT AS flights,
    first(carrier ORDER BY flown DESC, carrier) FILTER (carrier IS NOT NULL) AS main_carrier
FROM by_carrier
GROUP BY client, airport_a, airport_b
QUALIFY place <= 3
