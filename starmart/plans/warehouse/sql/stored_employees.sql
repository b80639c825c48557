SELECT * FROM wh_employee
