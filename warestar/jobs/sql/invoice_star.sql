-- invoice_star: final query over the shared star definitions.
SELECT * FROM invoice_star ORDER BY invoiceid
