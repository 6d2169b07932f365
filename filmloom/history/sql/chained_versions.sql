-- Each version once, with its tracked state, the state before it and the next version's start.
SELECT *, lag(state) OVER in_order AS was, lead(valid_from) OVER in_order AS next_from
FROM (
    SELECT *, count(*) AS copies, struct_pack(
        movie_title, release_date, original_language, vote_count, vote_average, popularity
    ) AS state
    FROM movie_versions
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY movie_id ORDER BY valid_from)
