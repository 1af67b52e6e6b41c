-- fact_payments: customer payments (ledger type 2), one row per transaction at its latest edit,
-- keyed to current customer and payment-method rows; amount received is the negated ledger amount.
, pay AS (
    SELECT DISTINCT ON (customertransactionid) CAST(customertransactionid AS BIGINT) AS paymentkey,
           CAST(invoiceid AS BIGINT) AS invoiceid,
           CAST(year(transactiondate) * 10000 + month(transactiondate) * 100 + day(transactiondate) AS INTEGER)
               AS datekey,
           CAST(customerid AS BIGINT) AS customerid, CAST(paymentmethodid AS INTEGER) AS paymentmethodid,
           CAST(-transactionamount AS DECIMAL(10,2)) AS amount_paid
    FROM customertransactions WHERE transactiontypeid = 2
    ORDER BY customertransactionid, lasteditedwhen DESC),
cur_pm AS (SELECT * FROM dimpaymentmethod WHERE date_to IS NULL)
SELECT p.paymentkey, p.invoiceid, p.datekey, c.customerkey, m.paymentmethodkey, p.amount_paid
FROM pay p LEFT JOIN cur_cust c ON c.customerid = p.customerid
LEFT JOIN cur_pm m ON m.paymentmethodid = p.paymentmethodid
