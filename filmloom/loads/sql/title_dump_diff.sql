WITH listed AS (
    SELECT * FROM ${dump_fields}
    WHERE well_formed AND tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dump_date, tconst ORDER BY file_id, line_no) = 1
), steps AS (
    SELECT dump_date AS later, lag(dump_date) OVER (ORDER BY dump_date) AS earlier
    FROM (SELECT DISTINCT dump_date FROM dump_lines)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT later, tconst,
           CASE WHEN a.line_no IS NULL THEN 'added'
                WHEN b.line_no IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN a.title_type IS DISTINCT FROM b.title_type THEN 'titleType' END,
               CASE WHEN a.primary_title IS DISTINCT FROM b.primary_title THEN 'primaryTitle' END,
               CASE WHEN a.original_title IS DISTINCT FROM b.original_title
                    THEN 'originalTitle' END,
               CASE WHEN a.is_adult IS DISTINCT FROM b.is_adult THEN 'isAdult' END,
               CASE WHEN a.start_year IS DISTINCT FROM b.start_year THEN 'startYear' END,
               CASE WHEN a.end_year IS DISTINCT FROM b.end_year THEN 'endYear' END,
               CASE WHEN a.runtime_minutes IS DISTINCT FROM b.runtime_minutes
                    THEN 'runtimeMinutes' END,
               CASE WHEN a.genres IS DISTINCT FROM b.genres THEN 'genres' END
           ) AS differing,
           CASE WHEN b.line_no IS NULL THEN a.primary_title ELSE b.primary_title END AS shown_title
    FROM (SELECT * FROM steps JOIN listed ON dump_date = earlier) AS a
    FULL JOIN (SELECT * FROM steps JOIN listed ON dump_date = later) AS b USING (later, tconst)
)
SELECT later AS dump_date, tconst, change_type,
       CASE WHEN change_type = 'changed' THEN differing ELSE '' END AS changed_fields,
       shown_title AS primary_title
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
