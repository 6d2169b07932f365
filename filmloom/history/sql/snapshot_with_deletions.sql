WITH runs AS (
    SELECT *, lead(valid_from) OVER (ORDER BY valid_from) AS next_run FROM ${snapshot_times}
), states AS (
    FROM ${model_states_by_load} JOIN runs USING (load_date)
    UNION ALL BY NAME
    SELECT 'movies' AS history, CAST(movie_id AS VARCHAR) AS key_text, popularity AS measure,
           runs.*,
           struct_pack(
               movie_title := title, release_date, original_language, vote_count, vote_average,
               popularity
           ) AS state
    FROM ${movies_after_each_load} JOIN runs USING (load_date)
), compared AS (
    SELECT *, coalesce(
        lag(next_run) OVER earlier = valid_from
        AND lag(row_count) OVER earlier IS NOT DISTINCT FROM row_count
        AND lag(state) OVER earlier IS NOT DISTINCT FROM state
        AND (lag(measure) OVER earlier IS NOT DISTINCT FROM measure
             OR history != 'top_10'
                AND abs(lag(measure) OVER earlier - measure) <= 1e-9 * abs(measure)),
        false
    ) AS continues
    FROM states
    WINDOW earlier AS (PARTITION BY history, key_text ORDER BY valid_from)
), spells AS (
    SELECT history, key_text, min(valid_from) AS valid_from,
           last(next_run ORDER BY valid_from) AS valid_to, any_value(state) AS state,
           any_value(row_count) AS row_count, first(measure ORDER BY valid_from) AS measure
    FROM (
        SELECT *, count(*) FILTER (NOT continues)
                  OVER (PARTITION BY history, key_text ORDER BY valid_from) AS spell
        FROM compared
    )
    GROUP BY history, key_text, spell
), inherited AS (
    -- An open version of the stored history stands for the first spell if it agrees with it.
    SELECT old.*, CAST(movie_id AS VARCHAR) AS key_text,
           (SELECT min(valid_from) FROM runs) AS start,
           spells.valid_to AS spell_end, spells.key_text IS NULL AS is_absent,
           old.valid_to IS NULL AND old.state IS NOT DISTINCT FROM spells.state AS goes_on
    FROM ${chained_versions} AS old
    LEFT JOIN (
        FROM spells WHERE history = 'movies' AND valid_from = (SELECT min(valid_from) FROM runs)
    ) AS spells ON spells.key_text = CAST(movie_id AS VARCHAR)
)
SELECT 'movies' AS history, key_text, valid_from,
       coalesce(valid_to, if(goes_on, spell_end, start)) AS valid_to,
       inherited.valid_to IS NULL AND is_absent AND start IS NOT NULL AS removed,
       CAST(NULL AS BIGINT) AS row_count, state.popularity AS measure
FROM inherited
UNION ALL
SELECT history, key_text, valid_from, valid_to,
       valid_to IS DISTINCT FROM lead(valid_from)
           OVER (PARTITION BY history, key_text ORDER BY valid_from),
       row_count, measure
FROM spells
ANTI JOIN (SELECT 'movies' AS history, key_text, start AS valid_from FROM inherited WHERE goes_on)
    USING (history, key_text, valid_from)
