-- payments_by_method_month: payments and amount received per month of the transaction date and
-- current payment-method name; a payment without a known method counts under '(none)'.
, pay AS (
    SELECT DISTINCT ON (customertransactionid) transactiondate, CAST(paymentmethodid AS INTEGER) AS paymentmethodid,
           CAST(-transactionamount AS DECIMAL(10,2)) AS amount_paid
    FROM customertransactions WHERE transactiontypeid = 2
    ORDER BY customertransactionid, lasteditedwhen DESC),
cur_pm AS (SELECT * FROM dimpaymentmethod WHERE date_to IS NULL)
SELECT CAST(year(p.transactiondate) AS INTEGER) AS year, CAST(month(p.transactiondate) AS INTEGER) AS month,
       coalesce(m.paymentmethodname, '(none)') AS payment_method, count(*) AS payments,
       CAST(sum(p.amount_paid) AS DECIMAL(20,2)) AS amount_paid
FROM pay p LEFT JOIN cur_pm m ON m.paymentmethodid = p.paymentmethodid
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
