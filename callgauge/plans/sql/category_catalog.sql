-- The categories of every named collection, with their section, language and size.
WITH expanded AS (
    SELECT unnest(CASE dataset
        WHEN 'web_search' THEN ['web_search_base', 'web_search_no_snippet']
        WHEN 'memory' THEN ['memory_kv', 'memory_vector', 'memory_rec_sum']
        ELSE [dataset] END) AS category, 1 AS entries
    FROM eval_cases WHERE NOT contains(dataset, 'prereq')
    UNION ALL SELECT 'format_sensitivity', 26 FROM eval_cases WHERE format_pos IS NOT NULL
),
described AS (
    SELECT category,
        CASE WHEN contains(category, 'format_sensitivity') THEN 'format_sensitivity'
            WHEN contains(category, 'live') THEN 'live'
            WHEN contains(category, 'multi_turn') THEN 'multi_turn'
            WHEN regexp_matches(category, 'web_search|memory') THEN 'agentic'
            ELSE 'non_live' END AS section,
        CASE WHEN contains(category, 'javascript') THEN 'javascript'
            WHEN contains(category, 'java') THEN 'java'
            ELSE 'python' END AS language,
        sum(entries)::BIGINT AS entries
    FROM expanded GROUP BY category
)
SELECT 'all' AS collection, * FROM described
UNION ALL SELECT unnest(['all_scoring', section]), * FROM described WHERE section <> 'format_sensitivity'
UNION ALL SELECT unnest(['single_turn', if(language = 'python', 'python', 'non_python')]), *
    FROM described WHERE section IN ('live', 'non_live')
UNION ALL SELECT 'memory', * FROM described WHERE contains(category, 'memory')
UNION ALL SELECT 'web_search', * FROM described WHERE contains(category, 'web_search')
