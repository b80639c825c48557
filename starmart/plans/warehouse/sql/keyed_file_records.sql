-- The contents of a warehouse loaded from the export files, without `payroll_id`.
WITH records AS {{ cleaned_files }}
SELECT * FROM {{ ranked_records }}
