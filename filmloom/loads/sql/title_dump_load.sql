WITH loaded AS (
    SELECT tconst, title_type, primary_title, CAST(year_value AS INTEGER) AS start_year, genres
    FROM ${dump_fields}
    WHERE well_formed AND title_type = 'movie' AND year_value = year(dump_date)
      AND tconst IS NOT NULL AND primary_title IS NOT NULL AND genres IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC, file_id, line_no) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM raw_titles ANTI JOIN loaded USING (tconst)
