-- The scores on each standard question of each quiz version.
SELECT course_id, version, question, count(*) AS sittings,
    avg(score) AS mean_score, median(score) AS median_score,
    count(*) FILTER (score >= 1) AS full_marks, count(*) FILTER (score <= 0) AS no_marks
FROM question_responses
GROUP BY course_id, version, question
