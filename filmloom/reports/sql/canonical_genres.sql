-- Every genre text of either source with the set that it stands for.
SELECT genre_text, list_distinct([
    CASE WHEN trim(piece, ' ') = 'Sci-Fi' THEN 'Science Fiction' ELSE trim(piece, ' ') END
    FOR piece IN string_split(genre_text, ',') IF trim(piece, ' ') NOT IN ('', '\N')
]) AS genre_set
FROM (SELECT genre_ids AS genre_text FROM raw_movies UNION SELECT genres FROM raw_titles)
WHERE genre_text IS NOT NULL
