-- receivables_aging: open invoice charges per customer by age at the newest transaction date.
SELECT c.customerid, any_value(n.customername) AS customername,
       coalesce(sum(b) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(b) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(b) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(b) FILTER (age > 90), 0) AS over_90, sum(b) AS total
FROM (SELECT customerid, outstandingbalance AS b,
             CAST((SELECT max(transactiondate) FROM customertransactions) AS DATE) - CAST(transactiondate AS DATE) AS age
      FROM customertransactions WHERE transactiontypeid = 1 AND outstandingbalance <> 0) c
LEFT JOIN (SELECT * FROM stg_cust_l WHERE load_no = (SELECT max(load_no) FROM stg_cust_l)) n USING (customerid)
GROUP BY c.customerid
