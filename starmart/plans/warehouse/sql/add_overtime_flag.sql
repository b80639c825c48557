SELECT *, ot_hours > 0 AS has_overtime FROM wh_fact
