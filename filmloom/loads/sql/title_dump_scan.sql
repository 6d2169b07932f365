SELECT file_id, line_no, dump_date, tconst, title_type, primary_title, original_title,
       CASE is_adult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       whole[1] AS start_year, whole[2] AS end_year, whole[3] AS runtime_minutes, genres
FROM (
    SELECT *, [
        CASE WHEN x = floor(x) THEN TRY_CAST(x AS INTEGER) END
        FOR x IN [TRY_CAST(field AS DOUBLE) FOR field IN [start_year, end_year, runtime_minutes]]
    ] AS whole
    FROM ${dump_fields}
    WHERE well_formed
)
