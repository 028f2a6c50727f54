-- Calls, tokens and throughput of the logged model work, per document type and in all.
WITH sums AS (
    SELECT doctype, count(*) AS replies, coalesce(sum(r.calls), 0)::BIGINT AS calls,
        coalesce(sum(r.prompt_tokens), 0)::BIGINT AS prompt_tokens,
        coalesce(sum(r.completion_tokens), 0)::BIGINT AS completion_tokens,
        min(r.started_at) AS first_start, max(r.ended_at) AS last_end,
        coalesce(sum(epoch_us(r.ended_at) - epoch_us(r.started_at)), 0) / 1e6 AS seconds
    FROM (SELECT doctype, unnest(replies) AS r FROM source_docs)
    WHERE r IS NOT NULL GROUP BY ROLLUP (doctype) HAVING count(*) > 0
)
SELECT if(doctype IS NULL, 'all', 'doctype') AS scope, coalesce(doctype, '') AS doctype, replies, calls,
    prompt_tokens, completion_tokens, prompt_tokens + completion_tokens AS total_tokens, first_start, last_end, seconds,
    if(seconds > 0, (prompt_tokens + completion_tokens) / seconds, 0) AS tokens_per_second
FROM sums
