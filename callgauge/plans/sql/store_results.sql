-- The current result of each model and entry, and its place in the result store.
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY model, entry_id) AS writes,
        coalesce(nullif(regexp_extract(split_part(entry_id, ':', 1), '(?s)^(.*)_', 1), ''), 'unknown') AS category
    FROM (SELECT DISTINCT model, entry_id, write_id, written_at, result FROM model_results)
    QUALIFY row_number() OVER (PARTITION BY model, entry_id ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT model, entry_id, replace(model, '/', '_') AS model_dir,
    CASE WHEN contains(category, 'format_sensitivity') THEN 'format_sensitivity'
        WHEN contains(category, 'live') THEN 'live'
        WHEN contains(category, 'multi_turn') THEN 'multi_turn'
        WHEN starts_with(category, 'memory_') THEN 'agentic/memory/' || replace(category[8:], '_prereq', '')
        WHEN contains(category, 'web_search') THEN 'agentic'
        ELSE 'non_live' END AS folder,
    category, write_id, written_at, writes, result
FROM newest
