-- One row with the lists of the names, the types and the non-null counts of the columns of `source`.
SELECT (SELECT list(column_name) FROM (DESCRIBE SELECT * FROM source)),
       [UNPACK(typeof(min(COLUMNS(*))))], [UNPACK(count(COLUMNS(*)))]
FROM source
