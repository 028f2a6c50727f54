-- Per tool, in how many tasks it is offered and what those tasks are like.
WITH offers AS (
    SELECT DISTINCT task_uid, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS tool_name
    FROM (SELECT task_uid, unnest(string_split(tool_names, '|')) AS piece FROM agent_tasks)
)
SELECT tool_name, split_part(tool_name, '.', 1) AS tool_prefix, count(*) AS n_tasks, avg(can_answer) AS answer_rate,
    avg(num_available_tools) AS avg_co_available_tools, avg(query_word_count) AS avg_query_word_count,
    avg(total_params) AS avg_total_params, avg(total_required_params) AS avg_required_params,
    avg(is_live_benchmark) AS live_rate, ln(1 + count(*)) AS log_n_tasks,
    ln(1 + avg(total_params)) AS log_avg_total_params,
    if(avg(total_params) > 0, avg(total_required_params) / avg(total_params), 0) AS required_param_share
FROM offers JOIN agent_tasks USING (task_uid) WHERE tool_name <> '' GROUP BY tool_name
