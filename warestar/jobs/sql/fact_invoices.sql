-- fact_invoices: final query over the shared star definitions.
SELECT * FROM factinvoices
