-- What each try at a problem scored.
WITH tries AS (
    SELECT course_id, score, row_number() OVER answer AS try_no,
        max(score) OVER (answer ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
        max(score) OVER (answer ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM counted_attempts
    WINDOW answer AS (PARTITION BY course_id, path, email, problem_id ORDER BY submitted_at, row_no)
)
SELECT course_id, try_no, count(*) AS attempts, avg(score) AS mean_score,
    avg(best_so_far) AS mean_best_so_far, count(*) FILTER (score > best_before) AS improved
FROM tries
GROUP BY course_id, try_no
