-- dim_lookup_methods: final query over the shared star definitions.
SELECT 'deliverymethod' AS dimension, deliverymethodkey AS surrogate_key, deliverymethodid AS business_key,
       deliverymethodname AS name, version, date_from, date_to FROM dimdeliverymethod
UNION ALL
SELECT 'paymentmethod', paymentmethodkey, paymentmethodid, paymentmethodname, version, date_from, date_to FROM dimpaymentmethod
ORDER BY 1, 3, 5
