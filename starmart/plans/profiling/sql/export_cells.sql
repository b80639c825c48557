-- One row per cell of the export, null if it is missing, with the row's fiscal year.
SELECT year_number, column_name, cell
FROM (
    SELECT TRY_CAST(regexp_extract(fiscal_year, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS year_number, *
    FROM {{ load_staging }}
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE year_number))
