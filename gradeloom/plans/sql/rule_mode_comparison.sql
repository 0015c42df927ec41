-- Each course's results under the four settings of the two rule switches. Bit 1 of a mode enforces
-- attendance, and bit 0 the version.
WITH tried AS (SELECT *, unnest([0, 1, 2, 3]) AS mode FROM judged_attempts),
best AS (
    SELECT mode, course_id, path, email, problem_id, max(score) AS score
    FROM tried
    WHERE NOT (late OR (absent AND mode >= 2) OR (wrong_version AND mode IN (1, 3)))
        AND email IS NOT NULL AND problem_id IS NOT NULL
    GROUP BY ALL
),
sizes AS (
    SELECT mode, course_id, path, count(DISTINCT problem_id) AS problems FROM best GROUP BY ALL
),
totals AS (
    SELECT mode, course_id, path, email, sum(score) / max(problems) AS total
    FROM best JOIN sizes USING (mode, course_id, path) GROUP BY ALL
),
people AS (SELECT mode, course_id, email, max(total) AS total FROM totals GROUP BY ALL),
strictest AS (SELECT course_id, email, total AS base FROM people WHERE mode = 3),
grid AS (SELECT course_id, unnest([0, 1, 2, 3]) AS mode FROM quiz_attempts GROUP BY course_id)
SELECT course_id, mode >= 2 AS enforce_attendance, mode IN (1, 3) AS enforce_version,
    count(total) AS scored, avg(total) AS mean_total,
    count(total) FILTER (base IS NULL) AS gained,
    count(*) FILTER (total - base > 1e-9) AS raised,
    count(*) FILTER (base - total > 1e-9) AS lowered
FROM grid LEFT JOIN people USING (mode, course_id) LEFT JOIN strictest USING (course_id, email)
GROUP BY course_id, mode
