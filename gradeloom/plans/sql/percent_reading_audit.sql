-- Score texts on which the decimal and the digits-only reading do not agree.
WITH texts AS (
    SELECT 'quiz_attempts' AS source, course_id, path, score_raw, score FROM typed_attempts
    UNION ALL
    SELECT 'problem_scores', course_id, path, score_raw, score FROM typed_problem_scores
),
readings AS (
    SELECT *, regexp_replace(score_raw, '[^0-9]', '', 'g') AS digits,
        CASE WHEN length(digits) <= 18 THEN TRY_CAST(digits AS DOUBLE) / 100 END AS digits_score
    FROM texts
)
SELECT source, course_id, path, score_raw, score AS decimal_score, digits_score,
    count(*) AS occurrences
FROM readings
WHERE score IS NULL OR digits_score IS NULL OR score <> digits_score
GROUP BY ALL
