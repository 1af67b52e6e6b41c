-- increment_children: lines of the invoices dated after the watermark.
SELECT invoicelineid, invoiceid, stockitemid, quantity, extendedprice FROM invoicelines
WHERE invoiceid IN (SELECT invoiceid FROM invoices WHERE invoicedate > DATE '2016-04-30')
