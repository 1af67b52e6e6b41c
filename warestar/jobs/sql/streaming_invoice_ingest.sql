-- streaming_invoice_ingest: distinct keys and newest edit per ingested table.
, ingest_totals AS (
    SELECT 'invoices' AS table_name, CAST(count(DISTINCT invoiceid) AS BIGINT) AS rows, max(lasteditedwhen) AS max_edited
    FROM invoices
    UNION ALL
    SELECT 'invoicelines', CAST(count(DISTINCT invoicelineid) AS BIGINT), max(lasteditedwhen) FROM invoicelines)
SELECT * FROM ingest_totals
