-- Every row of `source`, typed and filled. `source` has the 16 raw columns and a `batch` to pass through.
WITH cells AS (
    SELECT batch, CASE WHEN COLUMNS(* EXCLUDE batch) NOT IN {{ missing_spellings }} THEN COLUMNS(* EXCLUDE batch) END
    FROM source
), parsed AS (
    SELECT batch, last_name, first_name, agency_name, borough, title_description, pay_basis, leave_status,
           TRY_CAST(regexp_extract(fiscal_year, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS fiscal_year,
           try_strptime(
               regexp_extract(agency_start_date, '^ *(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d) *$', 1),
               ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS start_day,
           coalesce(TRY_CAST(regexp_extract(
               translate(COLUMNS('base_salary|_paid|other_pay'), '$,', ''), {{ number_pattern }}, 1)
               AS DECIMAL(18, 2)), 0),
           coalesce(TRY_CAST(regexp_extract(COLUMNS('_hours'), {{ number_pattern }}, 1) AS DOUBLE), 0)
    FROM cells
)
SELECT batch, fiscal_year,
       coalesce(last_name, 'Unknown') AS last_name,
       coalesce(first_name, 'Unknown') AS first_name,
       CASE WHEN start_day BETWEEN '1677-09-22' AND '2262-04-11' THEN start_day END AS agency_start_date,
       agency_name,
       coalesce(borough, 'Unknown') AS borough,
       coalesce(title_description, 'Unknown') AS title_description,
       base_salary,
       if(abs(regular_hours) < 1e16, regular_hours, 0) AS regular_hours,
       regular_gross_paid,
       if(abs(ot_hours) < 1e16, ot_hours, 0) AS ot_hours,
       total_ot_paid, total_other_pay, pay_basis, leave_status
FROM parsed
