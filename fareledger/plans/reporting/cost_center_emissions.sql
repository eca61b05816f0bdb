WITH centers AS (
    SELECT upper(trim(b.client)) AS client,
        coalesce([c FOR c IN [b.department, b.cost_center] IF trim(c) <> ''][1], '') AS cost_center,
        count(DISTINCT ticket_id) AS ticket_count, count(segment_id) AS flights,
        coalesce(sum(co2), 0)::DECIMAL(29, 4) AS co2
    FROM bookings b
    JOIN tickets USING (booking_id)
    LEFT JOIN flight_segments USING (booking_id)
    WHERE trim(b.client) <> '' AND NOT voided
    GROUP BY 1, 2
)
SELECT *, co2::DOUBLE / nullif(sum(co2) OVER (PARTITION BY client), 0)::DOUBLE AS co2_share
FROM centers
