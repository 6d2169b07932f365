WITH late AS (
    SELECT dump_date, min(file_id) AS file_id, 1 + rank() OVER (ORDER BY dump_date DESC) AS lands
    FROM dump_lines
    GROUP BY dump_date
), loaded AS (
    SELECT CAST(load_no AS INTEGER) AS load_no, tconst, struct_pack(
        title_type, primary_title, start_year := CAST(year_value AS INTEGER), genres
    ) AS state
    FROM ${dump_fields}
    LEFT JOIN late USING (dump_date, file_id)
    JOIN (SELECT 1 AS load_no UNION SELECT lands FROM late) ON coalesce(lands, 1) <= load_no
    WHERE well_formed AND title_type = 'movie' AND year_value = year(dump_date)
      AND tconst IS NOT NULL AND primary_title IS NOT NULL AND genres IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_no, tconst ORDER BY dump_date DESC, file_id, line_no
    ) = 1
), states AS (
    SELECT *, lag(state) OVER (PARTITION BY tconst ORDER BY load_no) AS earlier
    FROM (
        FROM loaded
        UNION ALL
        SELECT 0, tconst, struct_pack(title_type, primary_title, start_year, genres) FROM raw_titles
    )
)
SELECT load_no, tconst, if(earlier IS NULL, 'insert', 'update') AS action, state.*
FROM states
WHERE load_no > 0 AND state IS DISTINCT FROM earlier
