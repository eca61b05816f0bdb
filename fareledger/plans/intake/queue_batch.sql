WITH entries AS (
    SELECT booking_id, branch, coalesce(implant, '0') AS implant, file_name,
        min(queued_at) AS queued_at
    FROM billing_queue
    GROUP BY 1, 2, 3, 4
), work AS (
    SELECT 'air' AS kind, booking_id FROM tickets WHERE NOT used AND NOT voided
    UNION
    SELECT 'service', booking_id FROM booked_services WHERE NOT used AND NOT voided
)
SELECT kind,
    row_number() OVER (
        PARTITION BY kind ORDER BY queued_at, booking_id, branch, implant, file_name NULLS FIRST
    )::INTEGER AS place,
    booking_id, branch, implant, file_name, queued_at
FROM entries JOIN work USING (booking_id)
WHERE branch IN ('OFP', 'B01', 'B02') AND implant IN ('0', 'I01', 'I02', 'I12')
QUALIFY place <= if(kind = 'air', 50, 100)
