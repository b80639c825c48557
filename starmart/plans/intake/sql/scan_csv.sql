WITH lines AS {{ split_lines }}, cells AS (
    SELECT file_id,
           l.fields[list_position(h.fields, 'Fiscal Year')] AS fiscal_year,
           l.fields[list_position(h.fields, 'Last Name')] AS last_name,
           l.fields[list_position(h.fields, 'First Name')] AS first_name,
           l.fields[list_position(h.fields, 'Mid Init')] AS mid_init,
           l.fields[list_position(h.fields, 'Agency Start Date')] AS agency_start_date,
           l.fields[list_position(h.fields, 'Agency Name')] AS agency_name,
           l.fields[list_position(h.fields, 'Work Location Borough')] AS borough,
           l.fields[list_position(h.fields, 'Title Description')] AS title_description,
           l.fields[list_position(h.fields, 'Leave Status as of June 30')] AS leave_status,
           l.fields[list_position(h.fields, 'Base Salary')] AS base_salary,
           l.fields[list_position(h.fields, 'Pay Basis')] AS pay_basis,
           l.fields[list_position(h.fields, 'Regular Hours')] AS regular_hours,
           l.fields[list_position(h.fields, 'Regular Gross Paid')] AS regular_gross_paid,
           l.fields[list_position(h.fields, 'OT Hours')] AS ot_hours,
           l.fields[list_position(h.fields, 'Total OT Paid')] AS total_ot_paid,
           l.fields[list_position(h.fields, 'Total Other Pay')] AS total_other_pay
    FROM lines l JOIN lines h USING (file_id)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.line_text != '' AND l.well_quoted AND len(l.fields) <= len(h.fields)
)
SELECT file_id, CASE WHEN COLUMNS(* EXCLUDE file_id) NOT IN {{ missing_spellings }} THEN COLUMNS(* EXCLUDE file_id) END
FROM cells
