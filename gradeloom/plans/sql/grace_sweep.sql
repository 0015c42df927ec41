-- Each course's results under four grace periods.
WITH grid AS (
    SELECT course_id, unnest([0, 60, 300, 900]) AS grace FROM quiz_attempts GROUP BY course_id
),
tried AS (
    SELECT *, submitted_at > due_at + to_seconds(grace) AS too_late
    FROM judged_attempts JOIN grid USING (course_id)
),
best AS (
    SELECT grace, course_id, path, email, problem_id, max(score) AS score
    FROM tried
    WHERE NOT (too_late OR (absent AND enforce_attendance) OR (wrong_version AND enforce_version))
        AND email IS NOT NULL AND problem_id IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT grace, course_id, path, count(DISTINCT problem_id) AS problems FROM best GROUP BY ALL
),
totals AS (
    SELECT grace, course_id, path, email, sum(score) / max(problems) AS total
    FROM best JOIN sizes USING (grace, course_id, path) GROUP BY ALL
),
people AS (SELECT grace, course_id, email, max(total) AS total FROM totals GROUP BY ALL),
strictest AS (SELECT course_id, email, total AS base FROM people WHERE grace = 0),
overdue AS (SELECT grace, course_id, count(*) AS verdicts FROM tried WHERE too_late GROUP BY ALL)
SELECT course_id, grace, coalesce(max(verdicts), 0) AS late,
    count(total) AS scored, avg(total) AS mean_total,
    count(*) FILTER (total - base > 1e-9) AS raised,
    count(*) FILTER (base - total > 1e-9) AS lowered
FROM grid
LEFT JOIN overdue USING (grace, course_id)
LEFT JOIN people USING (grace, course_id)
LEFT JOIN strictest USING (course_id, email)
GROUP BY course_id, grace
