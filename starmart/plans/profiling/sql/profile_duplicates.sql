SELECT count(*) AS row_count, count(*) - count(DISTINCT staged) AS duplicate_rows FROM {{ load_staging }} staged
