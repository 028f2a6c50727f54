-- Per model, how many results it has, in how many categories, and when they were written.
SELECT model, count(DISTINCT entry_id) AS results,
    count(DISTINCT coalesce(nullif(regexp_extract(split_part(entry_id, ':', 1), '(?s)^(.*)_', 1), ''), 'unknown'))
        AS categories,
    min(written_at) AS first_written, max(written_at) AS last_written
FROM model_results GROUP BY model
