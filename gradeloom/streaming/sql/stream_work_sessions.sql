-- Each person's runs of attempts without a gap of more than 20 minutes.
WITH gaps AS (
    SELECT course_id, email, submitted_at,
        submitted_at - lag(submitted_at) OVER (PARTITION BY course_id, email ORDER BY submitted_at)
            AS gap
    FROM typed_attempts WHERE email IS NOT NULL AND submitted_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 20 MINUTE)
            OVER (PARTITION BY course_id, email ORDER BY submitted_at) AS session_no
    FROM gaps
)
SELECT course_id, email, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
    count(*) AS attempts
FROM numbered
GROUP BY course_id, email, session_no
