WITH lost AS (
    SELECT DISTINCT * FROM wh_fact ANTI JOIN wh_employee USING (employee_id)
), people AS (
    SELECT DISTINCT payroll_id, last_name, first_name, agency_start_date
    FROM lost JOIN wh_time y USING (time_id) JOIN wh_agency a USING (agency_id) JOIN wh_title t USING (title_id)
    JOIN {{ clean_payroll }} c USING (fiscal_year, base_salary, regular_gross_paid, total_ot_paid, total_other_pay)
    WHERE upper(trim(c.agency_name, ' ')) = upper(trim(a.agency_name, ' '))
      AND upper(trim(c.title_description, ' ')) = upper(trim(t.title_description, ' '))
), keyed AS (
    SELECT payroll_id, (
        SELECT min(employee_id) FROM wh_employee e
        WHERE e.last_name = p.last_name AND e.first_name = p.first_name
          AND e.agency_start_date IS NOT DISTINCT FROM p.agency_start_date
    ) AS member_id
    FROM people p
)
SELECT lost.payroll_id, count(keyed.payroll_id) AS candidates,
       CASE WHEN candidates = 0 THEN 'no_match' WHEN candidates > 1 THEN 'ambiguous'
            WHEN min(member_id) IS NULL THEN 'no_member' ELSE 'recovered' END AS status,
       CASE WHEN candidates = 1 THEN min(member_id) END AS recovered_id
FROM lost LEFT JOIN keyed ON keyed.payroll_id = lost.payroll_id GROUP BY lost.payroll_id
