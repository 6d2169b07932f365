SELECT original_language, measure, count(*) AS movie_count,
       count(*) FILTER (coalesce(reading, 0) <= 0) AS filled_count,
       avg(reading) FILTER (reading > 0) AS observed_mean,
       avg(CASE WHEN reading > 0 THEN reading ELSE mean_fill END) AS expected_mean
FROM (
    SELECT original_language,
           unnest(['popularity', 'vote_average', 'vote_count']) AS measure,
           unnest([popularity, vote_average, vote_count]) AS reading,
           unnest([5.5, 5.5, 10.5]) AS mean_fill
    FROM ${latest_polls}
)
GROUP BY ALL
