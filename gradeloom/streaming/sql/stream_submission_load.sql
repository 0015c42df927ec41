-- Each course's attempts in five-minute windows.
SELECT course_id, time_bucket(INTERVAL 5 MINUTE, submitted_at) AS window_start,
    count(*) AS attempts, count(*) FILTER (score >= 1) AS full_marks, avg(score) AS mean_score
FROM typed_attempts
WHERE submitted_at IS NOT NULL
GROUP BY course_id, window_start
