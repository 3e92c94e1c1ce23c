WITH RECURSIVE lost_questions AS (
    SELECT id FROM questions WHERE author_id NOT IN (SELECT id FROM users)
), dependants AS (
    SELECT *,
           user_id NOT IN (SELECT id FROM users)
           OR question_id NOT IN (SELECT id FROM questions)
           OR (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM replies)) AS direct
    FROM (
        SELECT 'replies' AS table_name, id, user_id, question_id, parent_id FROM replies
        UNION ALL
        SELECT 'question_followers', id, user_id, question_id, NULL FROM question_followers
        UNION ALL
        SELECT 'question_likes', id, user_id, question_id, NULL FROM question_likes
    )
), lost AS (
    SELECT table_name, id, direct FROM dependants
    WHERE direct OR question_id IN (SELECT id FROM lost_questions)
    UNION
    SELECT d.table_name, d.id, d.direct
    FROM dependants d JOIN lost ON lost.table_name = 'replies' AND lost.id = d.parent_id
)
SELECT * FROM lost
UNION ALL SELECT 'questions', id, true FROM lost_questions
