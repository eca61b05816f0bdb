WITH labelled AS (
    SELECT request_id, receipts,
        coalesce(
            source || '-' || series || repeat('0', 8 - length(doc_number::VARCHAR)) || doc_number
                || '-' || request_id,
            doc_ref
        ) AS label,
        unnest(if(len(receipts) > 0, range(1, len(receipts) + 1), [0]))::INTEGER AS receipt_no
    FROM invoice_requests
)
SELECT request_id, receipt_no, label, receipts[receipt_no].receipt AS receipt,
    m.name AS method_name,
    CASE WHEN receipt_no > 0 THEN if(receipts[receipt_no].kind = 1, 'tickets', 'other') END
        AS receipt_kind,
    receipts[receipt_no].amount AS amount,
    concat('Invoice ', label, ' with cash receipt ' || receipts[1].receipt) AS message
FROM labelled
LEFT JOIN master_data m ON m.kind = 'METHOD' AND m.code = receipts[receipt_no].method
