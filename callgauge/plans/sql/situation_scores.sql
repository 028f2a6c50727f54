-- Four scores that sum up a task, three of them also standardised.
WITH scores AS (
    SELECT task_uid,
        (aspect_coverage_ratio + least(greatest(query_tool_token_jaccard, 0), 0.4) / 0.4
            + least(greatest(query_tool_action_overlap, 0), 2) / 2) / 3 AS semantic_match,
        (ln(1 + greatest(num_available_tools, 0)) + ln(1 + greatest(total_params, 0))
            + ln(1 + greatest(total_required_params, 0))) / 3 AS tool_load,
        (ln(1 + greatest(risky_tool_action_count, 0))
            + query_sensitive_data_signal + query_code_signal + query_temporal_signal) / 4 AS risk,
        (ln(1 + least(greatest(query_word_count, 0), 200)) + ln(1 + greatest(query_multi_intent_score, 0))
            + ln(1 + least(greatest(query_specificity_score, 0), 20))) / 3 AS query_load
    FROM agent_tasks
)
SELECT *,
    coalesce((semantic_match - avg(semantic_match) OVER ()) / nullif(stddev_pop(semantic_match) OVER (), 0), 0)
        AS z_match,
    coalesce((tool_load - avg(tool_load) OVER ()) / nullif(stddev_pop(tool_load) OVER (), 0), 0) AS z_tool_load,
    coalesce((risk - avg(risk) OVER ()) / nullif(stddev_pop(risk) OVER (), 0), 0) AS z_risk
FROM scores
