SELECT load_date, movie_id, title AS movie_title, release_date, popularity
FROM ${staging_after_each_load}
QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY popularity DESC, movie_id) <= 10
