SELECT DISTINCT request_id, queued_at, booking_id, r.branch,
    (epoch_us(requested_at) - epoch_us(queued_at)) // 1000000 AS delay_seconds
FROM invoice_requests r JOIN billing_queue USING (booking_id)
WHERE queued_at BETWEEN requested_at - INTERVAL 7 DAY AND requested_at
