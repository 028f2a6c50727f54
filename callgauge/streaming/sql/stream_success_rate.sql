-- Success and failure rates per 30-minute window, sliding by 5 minutes, once all runs have arrived.
WITH windowed AS (
    SELECT to_timestamp(300 * (floor(epoch(ts) / 300) - unnest(range(6)))) AS window_start, agent, failed
    FROM (SELECT DISTINCT run_id, ts, agent, is_success IS NOT TRUE AS failed FROM agent_runs)
)
SELECT window_start, count(*) AS runs, count(*) FILTER (failed) AS failures,
    100 * avg((NOT failed)::INT) AS success_rate, 100 * avg(failed::INT) AS fail_rate,
    count(DISTINCT agent) FILTER (failed) AS failing_agents
FROM windowed GROUP BY window_start
