-- Runs and failures per agent, and the success rate of the log's last 30 minutes.
WITH once AS (
    SELECT DISTINCT run_id, coalesce(agent, 'Unknown Agent') AS agent, is_success IS NOT TRUE AS failed,
        ts > (SELECT max(ts) FROM agent_runs) - INTERVAL 30 MINUTE AS recent
    FROM agent_runs
)
SELECT agent, count(*) AS runs, count(*) FILTER (failed) AS failures,
    row_number() OVER (ORDER BY count(*) FILTER (failed) DESC, agent)::INT AS fail_rank,
    count(*) FILTER (recent) AS recent_runs, count(*) FILTER (recent AND failed) AS recent_failures,
    (SELECT 100 * avg((NOT failed)::INT) FROM once WHERE recent) AS recent_success_rate
FROM once GROUP BY agent
