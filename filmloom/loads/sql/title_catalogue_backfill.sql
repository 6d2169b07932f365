WITH loaded AS (
    SELECT tconst, title_type, primary_title, CAST(year_value AS INTEGER) AS start_year, genres
    FROM ${dump_fields}
    WHERE dump_date = (SELECT max(dump_date) FROM dump_lines)
      AND well_formed AND title_type = 'movie'
      AND year_value = floor(year_value) AND year_value BETWEEN 1 AND 9999
      AND tconst IS NOT NULL AND primary_title IS NOT NULL AND genres IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY file_id, line_no) = 1
)
SELECT loaded.*,
       CASE WHEN raw_titles.tconst IS NULL THEN 'insert'
            WHEN loaded IS DISTINCT FROM raw_titles THEN 'update'
            ELSE 'unchanged' END AS action
FROM loaded LEFT JOIN raw_titles ON loaded.tconst = raw_titles.tconst
UNION ALL
SELECT *, 'kept' FROM raw_titles ANTI JOIN loaded USING (tconst)
