-- uses: landing_lines
SELECT file_path, line_no, province, fields[2] AS time_record, fields[3] AS date_record,
       fields[4] AS time_forecast, fields[5] AS date_forecast, fields[6] AS temperature,
       fields[7] AS feel_like, fields[8] AS description, fields[9] AS wind_direction,
       fields[10] AS wind_speed, fields[11] AS humidity, fields[12] AS uv_index,
       fields[13] AS cloud_cover, fields[14] AS precipitation, fields[15] AS accumulation
FROM landing_lines WHERE reason IS NULL
