WITH current_replies AS (
    SELECT entry_id, lower(translate(result, ''' ,./-_*^', '"')) AS reply
    FROM model_results
    QUALIFY row_number() OVER (PARTITION BY entry_id, model ORDER BY written_at DESC, write_id DESC) = 1
),
camps AS (SELECT entry_id, reply, count(*) AS members FROM current_replies WHERE reply IS NOT NULL GROUP BY ALL)
SELECT
    entry_id,
    coalesce(nullif(regexp_extract(entry_id, '^([^:]+)_', 1), ''), 'unknown') AS category,
    regexp_replace(entry_id, '^format_sensitivity_[^:]*:[^:]+:', '') AS case_id,
    nullif(regexp_extract(entry_id, '^format_sensitivity_[^:]*:([^:]+):', 1), '') AS config,
    sum(members)::BIGINT AS models,
    count(*) AS different_replies,
    max(members) AS agreeing,
    first(reply ORDER BY members DESC, reply) AS usual_reply
FROM camps
GROUP BY entry_id
HAVING NOT regexp_matches(category, 'multi_turn|web_search|memory')
