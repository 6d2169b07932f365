SELECT * FROM ${movies_after_each_load} LEFT JOIN raw_titles ON title = primary_title
