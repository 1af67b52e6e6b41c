-- sales_star: final query over the shared star definitions.
SELECT saleskey, invoiceid, date, year, month, customer, category, salesterritory, country, product, brand, salesperson, issalesperson, quantity, extendedprice, lineprofit FROM sales_star ORDER BY saleskey
