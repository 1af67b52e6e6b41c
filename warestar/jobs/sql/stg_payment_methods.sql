-- stg_payment_methods: final query over the shared star definitions.
SELECT paymentmethodid, paymentmethodname FROM stg_pm_l WHERE load_no = 1
