SELECT load_date, genre, count(*) AS movie_count, avg(popularity) AS avg_popularity,
       avg(vote_count) AS avg_vote_count
FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM ${staging_after_each_load})
GROUP BY ALL
