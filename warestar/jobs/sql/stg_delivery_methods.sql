-- stg_delivery_methods: final query over the shared star definitions.
SELECT deliverymethodid, deliverymethodname FROM stg_dm_l WHERE load_no = 1
