-- increment_extract_lookback: invoices dated after the watermark minus one day of look-back.
SELECT invoiceid, customerid, invoicedate, lasteditedwhen FROM invoices WHERE invoicedate > DATE '2016-04-29'
