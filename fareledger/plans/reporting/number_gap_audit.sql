SELECT source, series,
    lag(doc_number) OVER (PARTITION BY source, series ORDER BY doc_number) + 1 AS gap_from,
    doc_number - 1 AS gap_to,
    gap_to - gap_from + 1 AS missing
FROM invoice_requests
WHERE source IS NOT NULL AND series IS NOT NULL AND doc_number IS NOT NULL
QUALIFY missing > 0
