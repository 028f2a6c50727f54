-- The 14 engineered features of every task.
WITH pieces AS (
    SELECT *, regexp_extract_all(query, '[A-Za-z0-9'']+') AS words, regexp_extract_all(query, '[A-Za-z]+') AS runs,
        [regexp_replace(n, '^\s+|\s+$', '', 'g') FOR n IN string_split(coalesce(tool_names, ''), '|')] AS tools,
        regexp_replace(coalesce(tool_names, ''), '([a-z])([A-Z])', '\1 \2', 'g') AS spaced_tools
    FROM agent_tasks
)
SELECT task_uid,
    coalesce(total_required_params / nullif(total_params, 0), 0) AS required_params_ratio,
    coalesce(total_params / nullif(num_available_tools, 0), 0) AS avg_params_per_tool,
    coalesce(list_avg([length(word) FOR word IN words]), 0) AS query_avg_word_length,
    regexp_matches(query, '[0-9]')::INT AS query_mentions_number,
    list_unique([split_part(tool, '.', 1) FOR tool IN tools IF tool <> ''])::INT AS tool_name_diversity,
    contains(query, '?')::INT AS query_has_question,
    coalesce(list_avg([(run = upper(run) AND length(run) > 1)::INT FOR run IN runs]), 0) AS query_uppercase_ratio,
    ln(1 + total_params) AS log_total_params,
    (num_available_tools = 0)::INT AS no_available_tools_flag,
    coalesce(total_required_params / nullif(num_available_tools, 0), 0) AS required_params_per_tool,
    ((len(string_split(query, '''')) - 1) // 2 + (len(string_split(query, '"')) - 1) // 2)::INT AS quoted_string_count,
    (query_word_count > (SELECT quantile_cont(query_word_count, 0.75) FROM agent_tasks))::INT AS long_query_flag,
    coalesce(tool_description_total_length / nullif(num_available_tools, 0), 0) AS tool_desc_per_tool,
    len(regexp_extract_all(spaced_tools, '[A-Za-z0-9]+'))::INT AS tool_name_token_count
FROM pieces
