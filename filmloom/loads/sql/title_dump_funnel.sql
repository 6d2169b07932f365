WITH judged AS (
    SELECT *,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN title_type IS DISTINCT FROM 'movie' THEN 'not_movie'
                WHEN year_value IS NULL THEN 'no_year'
                WHEN year_value <> year(dump_date) THEN 'other_year'
                WHEN tconst IS NULL OR primary_title IS NULL OR genres IS NULL THEN 'missing_field'
           END AS dropped_as
    FROM ${dump_fields}
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY dump_date, dropped_as, tconst ORDER BY file_id, line_no
    ) AS occurrence
    FROM judged
)
SELECT dump_date,
       coalesce(dropped_as, CASE WHEN occurrence = 1 THEN 'loaded' ELSE 'duplicate' END) AS outcome,
       count(*) AS line_count
FROM numbered
GROUP BY ALL
