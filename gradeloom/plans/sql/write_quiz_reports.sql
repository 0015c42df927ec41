-- How many rows and emails each review table holds for each course.
WITH stored AS (
    SELECT 'ungraded_report' AS report, course_id, email FROM ungraded_report
    UNION ALL SELECT 'dropped_report', course_id, email FROM dropped_report
    UNION ALL SELECT 'dropped_for_ungraded', course_id, email FROM dropped_for_ungraded
    UNION ALL SELECT 'question_scores', course_id, email FROM question_scores
)
SELECT report, course_id, count(*) AS stored_rows, count(DISTINCT email) AS emails
FROM stored
GROUP BY ALL
