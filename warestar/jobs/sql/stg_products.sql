-- stg_products: final query over the shared star definitions.
SELECT stockitemid, stockitemname, brand FROM stg_prod_l WHERE load_no = (SELECT max(load_no) FROM stg_prod_l)
