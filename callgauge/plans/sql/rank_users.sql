-- Contributors ranked by likes and by published prompts, and whether their profile mentions "research".
WITH once AS (
    SELECT DISTINCT battle_id, ts, user_id, user_name, user_bio, user_role, saved, likes
    FROM battles WHERE user_id IS NOT NULL
),
totals AS (
    SELECT user_id, count(*) FILTER (saved) AS saved_prompts,
        coalesce(sum(likes) FILTER (saved), 0)::BIGINT AS total_likes
    FROM once GROUP BY user_id
),
profiles AS (SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, battle_id DESC) = 1)
SELECT user_id, user_name, saved_prompts, total_likes,
    row_number() OVER (ORDER BY total_likes DESC, saved_prompts DESC, user_id) AS likes_rank,
    row_number() OVER (ORDER BY saved_prompts DESC, total_likes DESC, user_id) AS prompts_rank,
    contains(lower(concat_ws(' ', user_name, user_bio, user_role)), 'research') AS matches
FROM totals JOIN profiles USING (user_id)
