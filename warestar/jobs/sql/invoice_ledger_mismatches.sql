-- invoice_ledger_mismatches: invoices on which the invoice lines and the receivables ledger disagree.
, charges AS (
    SELECT invoiceid, count(*) FILTER (transactiontypeid = 1) AS n,
           coalesce(sum(transactionamount) FILTER (transactiontypeid = 1), 0) AS charged
    FROM customertransactions WHERE invoiceid IS NOT NULL GROUP BY invoiceid),
found AS (
    SELECT i.invoiceid, CASE WHEN coalesce(c.n, 0) = 0 THEN 'not_charged'
                             WHEN c.charged <> coalesce(a.invoiceamount, 0) THEN 'amount_differs' END AS status,
           coalesce(a.invoiceamount, 0) AS invoiced, coalesce(c.charged, 0) AS charged
    FROM inv i LEFT JOIN amounts a USING (invoiceid) LEFT JOIN charges c USING (invoiceid)
    UNION ALL
    SELECT invoiceid, 'unknown_invoice', 0, charged FROM charges WHERE invoiceid NOT IN (SELECT invoiceid FROM inv))
SELECT invoiceid, status, invoiced, charged, charged - invoiced AS difference FROM found WHERE status IS NOT NULL
