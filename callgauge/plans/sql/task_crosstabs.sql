-- The label crossed with six dimensions of a task.
WITH dimensions AS (
    SELECT can_answer, is_live_benchmark::VARCHAR AS is_live_benchmark, task_domain, task_complexity,
        query_aspects, tool_aspects,
        CASE WHEN aspect_coverage_ratio > 1 THEN NULL
            WHEN aspect_coverage_ratio > 0.5 THEN '(0.5, 1]'
            WHEN aspect_coverage_ratio > 0 THEN '(0, 0.5]'
            WHEN aspect_coverage_ratio > -0.01 THEN '0' END AS coverage_bin
    FROM agent_tasks
)
SELECT dimension, value, count(*) AS tasks, count(*) FILTER (can_answer = 0) AS refused,
    count(*) FILTER (can_answer = 1) AS answerable, avg((can_answer = 1)::INT) AS answer_rate,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value)::INT AS rank
FROM (UNPIVOT dimensions ON COLUMNS(* EXCLUDE can_answer) INTO NAME dimension VALUE value)
GROUP BY dimension, value
QUALIFY rank <= 12 OR dimension NOT IN ('query_aspects', 'tool_aspects')
