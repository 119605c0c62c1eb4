-- Every line of the csv files, with its fields and the reason if it does not load.
WITH files AS (
    SELECT file_path,
           regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
               AS lines
    FROM landing_files WHERE ends_with(file_path, '.csv') AND content <> ''
), split AS (
    SELECT *, if(rtrim(line, ';') = '', [], string_split(rtrim(line, ';'), ';')) AS fields,
           string_split(regexp_replace(fields[1], '(, )+$', ''), ', ')[2] AS province
    FROM (SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
          FROM files)
)
SELECT *, CASE WHEN line_no > 24 THEN 'past_limit' WHEN line = '' THEN 'blank'
               WHEN len(fields) < 15 THEN 'short'
               WHEN province IS NULL THEN 'no_province' END AS reason
FROM split
