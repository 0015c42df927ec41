-- The best totals that differ when attempts from before their slot do not count.
WITH answers AS (
    SELECT course_id, path, email, problem_id, max(score) AS score
    FROM judged_attempts
    WHERE valid AND submitted_at >= slot_start AND email IS NOT NULL AND problem_id IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT course_id, path, count(DISTINCT problem_id) AS problems FROM answers GROUP BY ALL
),
sittings AS (
    SELECT course_id, path, email, sum(score) / max(problems) AS total
    FROM answers JOIN sizes USING (course_id, path) GROUP BY ALL
),
regraded AS (
    SELECT course_id, email, max(total) AS new_total FROM sittings GROUP BY ALL
)
SELECT course_id, email, best_total AS old_total, new_total,
    CASE
        WHEN new_total IS NULL THEN 'erased' WHEN new_total > best_total THEN 'raised' ELSE 'lowered'
    END AS effect
FROM best_quiz_totals LEFT JOIN regraded USING (course_id, email)
WHERE new_total IS NULL OR abs(new_total - best_total) > 1e-9
