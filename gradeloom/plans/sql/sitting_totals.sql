-- Each student's total in each file, and their best one.
WITH sizes AS (
    SELECT course_id, path, count(DISTINCT problem_id) AS problems FROM best_scores GROUP BY ALL
),
sittings AS (
    SELECT course_id, path, email, version,
        count(*) AS answered, problems, sum(score) / problems AS total
    FROM best_scores JOIN sizes USING (course_id, path)
    GROUP BY course_id, path, email, version, problems
)
SELECT *, max(total) OVER (PARTITION BY course_id, email) AS best_total
FROM sittings
