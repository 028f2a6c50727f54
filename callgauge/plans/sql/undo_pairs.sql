-- Per action, the first call that reversed it and all calls that failed to.
SELECT forward_call, count(*) AS attempts, arg_min(undo_call, run_id) FILTER (undo_ok) AS working_undo,
    coalesce(list(undo_call ORDER BY run_id) FILTER (NOT undo_ok), []) AS failed_undos
FROM (SELECT DISTINCT run_id, forward_call, undo_call, undo_ok FROM agent_runs)
WHERE forward_call IS NOT NULL AND undo_call IS NOT NULL AND undo_ok IS NOT NULL
GROUP BY forward_call
