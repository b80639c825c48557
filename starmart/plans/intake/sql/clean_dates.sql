WITH spellings AS (
    SELECT agency_start_date AS raw_text, count(*) AS row_count,
           try_strptime(regexp_extract(agency_start_date, '^ *(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d) *$', 1),
                        ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS start_day
    FROM payroll_raw GROUP BY agency_start_date
), dated AS (
    SELECT *, CASE WHEN start_day BETWEEN '1677-09-22' AND '2262-04-11' THEN start_day END AS start_date FROM spellings
)
SELECT raw_text,
       CASE WHEN coalesce(raw_text, '') IN {{ missing_spellings }} THEN 'missing'
            WHEN start_date IS NULL THEN 'bad' ELSE 'valid' END AS status,
       start_date, coalesce(start_date::VARCHAR, 'NaT') AS date_key, row_count
FROM dated
