-- stg_employees: final query over the shared star definitions.
SELECT personid, fullname, issalesperson FROM stg_emp_l WHERE load_no = (SELECT max(load_no) FROM stg_emp_l)
