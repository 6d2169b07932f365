-- The dump's lines without headers, split into text fields.
SELECT file_id, line_no, dump_date, len(f) = 9 AS well_formed,
       f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title, f[4] AS original_title,
       f[5] AS is_adult, f[6] AS start_year, f[7] AS end_year, f[8] AS runtime_minutes,
       f[9] AS genres,
       CASE WHEN isfinite(TRY_CAST(f[6] AS DOUBLE)) THEN TRY_CAST(f[6] AS DOUBLE) END AS year_value
FROM (
    SELECT *, [nullif(nullif(x, '\N'), '') FOR x IN string_split(line_text, chr(9))] AS f
    FROM dump_lines
    WHERE line_no <> 1
)
