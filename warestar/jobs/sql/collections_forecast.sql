-- Open balances times the estimated chance of payment within so many days.
, charge AS (
    SELECT customerid, outstandingbalance, finalizationdate IS NOT NULL AS settled,
           greatest(0, date_diff('day', transactiondate,
                    coalesce(finalizationdate, (SELECT max(transactiondate) FROM customertransactions)))) AS age
    FROM customertransactions WHERE transactiontypeid = 1),
steps AS (
    SELECT t.age, 1 - t.settled / (SELECT count(*) FROM charge c WHERE c.age >= t.age) AS factor
    FROM (SELECT age, CAST(count(*) AS DOUBLE) AS settled FROM charge WHERE settled GROUP BY age) t),
days AS (SELECT unnest(generate_series(0, (SELECT max(age) + 90 FROM charge))) AS age),
curve AS (SELECT d.age, coalesce(product(s.factor), 1) AS s FROM days d LEFT JOIN steps s ON s.age <= d.age GROUP BY d.age)
SELECT c.customerid, CAST(coalesce(sum(c.outstandingbalance), 0) AS DECIMAL(28,2)) AS open,
       coalesce(sum(CASE WHEN n.s > 0 THEN c.outstandingbalance * (1 - a.s / n.s) ELSE 0 END), 0) AS due_30,
       coalesce(sum(CASE WHEN n.s > 0 THEN c.outstandingbalance * (1 - b.s / n.s) ELSE 0 END), 0) AS due_60,
       coalesce(sum(CASE WHEN n.s > 0 THEN c.outstandingbalance * (1 - e.s / n.s) ELSE 0 END), 0) AS due_90
FROM charge c JOIN curve n ON n.age = c.age JOIN curve a ON a.age = c.age + 30 JOIN curve b ON b.age = c.age + 60
JOIN curve e ON e.age = c.age + 90
WHERE NOT c.settled GROUP BY c.customerid
