WITH lines AS {{ split_lines }}, headers AS (
    SELECT file_id, fields AS names,
           [name FOR name IN fields IF name IN (
               'Fiscal Year', 'Last Name', 'First Name', 'Mid Init', 'Agency Start Date', 'Agency Name',
               'Work Location Borough', 'Title Description', 'Leave Status as of June 30', 'Base Salary', 'Pay Basis',
               'Regular Hours', 'Regular Gross Paid', 'OT Hours', 'Total OT Paid', 'Total Other Pay')] AS known
    FROM lines WHERE line_no = 1
), kinds AS (
    SELECT file_id,
           (16 - len(list_distinct(known)))::INTEGER AS absent_headers,
           (len(names) - len(known))::INTEGER AS unknown_headers,
           CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty' WHEN NOT well_quoted THEN 'misquoted'
                WHEN len(fields) > len(names) THEN 'long' WHEN len(fields) < len(names) THEN 'short'
                ELSE 'complete' END AS kind
    FROM lines JOIN headers USING (file_id)
)
SELECT file_id, absent_headers, unknown_headers,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'misquoted') AS misquoted_lines,
       count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'complete') AS complete_lines
FROM kinds GROUP BY ALL
