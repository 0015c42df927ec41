-- The attempted problems of graded files that no attempt counts for.
WITH attempted AS (
    SELECT course_id, path, problem_id, count(DISTINCT email) AS submitters
    FROM quiz_attempts WHERE problem_id IS NOT NULL GROUP BY ALL
),
divisors AS (
    SELECT DISTINCT course_id, path, problems AS counted_problems FROM sitting_totals
)
SELECT course_id, path, problem_id, submitters, counted_problems
FROM attempted
JOIN divisors USING (course_id, path)
ANTI JOIN best_scores USING (course_id, path, problem_id)
