SELECT poll_id, id, title, release_date,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'no_id' END,
           CASE WHEN title IS NULL THEN 'no_title' END,
           CASE WHEN coalesce(release_date, '') = '' THEN 'no_date'
                WHEN release_day IS NULL THEN 'bad_date' END,
           CASE WHEN original_language IS NULL THEN 'no_language' END
       ) AS reasons
FROM ${distinct_polls}
WHERE reasons <> ''
