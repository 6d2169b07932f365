SELECT history, count(*) FILTER (differs) AS versions,
       count(DISTINCT [row_key]) FILTER (run_no IS NOT NULL) AS open_versions,
       count(*) FILTER (differs AND run_no = 2) AS opened_by_run_2
FROM ${snapshot_names} LEFT JOIN ${model_keys_around_batches} USING (history)
GROUP BY history
