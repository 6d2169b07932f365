SELECT *
FROM (
    SELECT movie_id, valid_from, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN valid_to <= valid_from THEN 'empty_interval' END,
        CASE WHEN valid_to IS NULL AND next_from IS NOT NULL THEN 'open_not_last' END,
        CASE WHEN valid_to > next_from THEN 'overlap' END,
        CASE WHEN valid_to < next_from THEN 'gap' END,
        CASE WHEN state IS NOT DISTINCT FROM was THEN 'no_change' END
    ]) AS issue
    FROM ${chained_versions}
)
WHERE issue IS NOT NULL
