SELECT CASE WHEN COLUMNS(*) NOT IN {{ missing_spellings }} THEN COLUMNS(*) END
FROM payroll_raw
