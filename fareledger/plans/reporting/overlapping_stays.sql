WITH stays AS (
    SELECT service_id, stay.check_in, stay.check_out,
        nullif(upper(trim(replace(b.client, chr(9), ''))), '') AS client,
        nullif(upper(trim(replace(last_name, chr(9), ''))), '') AS last_name,
        nullif(upper(trim(replace(first_name, chr(9), ''))), '') AS first_name
    FROM booked_services JOIN bookings b USING (booking_id)
    WHERE NOT voided AND stay.check_in < stay.check_out
)
SELECT a.service_id, client, count(*) AS overlap_count, min(b.service_id) AS first_other_id
FROM stays a JOIN stays b USING (client, last_name, first_name)
WHERE a.service_id <> b.service_id AND a.check_in < b.check_out AND b.check_in < a.check_out
GROUP BY a.service_id, client
