-- An 80/10/10 split within each label, in the order of a seeded hash of the id.
SELECT task_uid, can_answer,
    CASE WHEN place <= n * 8 // 10 THEN 'train' WHEN place <= n * 9 // 10 THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT task_uid, can_answer, count(*) OVER (PARTITION BY can_answer) AS n,
        row_number() OVER (PARTITION BY can_answer ORDER BY md5('42:' || task_uid), task_uid) AS place
    FROM agent_tasks
)
