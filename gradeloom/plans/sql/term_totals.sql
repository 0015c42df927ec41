-- Each student's result over imports, the quiz and existing grades.
WITH filled AS (
    SELECT course_id, row_no, col_no, points
    FROM upsert_gradebook ANTI JOIN quiz_columns USING (course_id, col_no)
    UNION ALL
    SELECT course_id, row_no, col_no, max(points)
    FROM grade_quiz JOIN quiz_columns USING (course_id) GROUP BY ALL
),
counting AS (SELECT * FROM assignment_catalog WHERE points_possible > 0)
SELECT course_id, row_no, user_id,
    count(points) AS graded, count(points_possible) - count(points) AS missing,
    coalesce(sum(points), 0) AS earned,
    coalesce(sum(points_possible) FILTER (points IS NOT NULL), 0) AS possible,
    sum(points) / sum(points_possible) FILTER (points IS NOT NULL) AS fraction
FROM gradebook
LEFT JOIN counting USING (course_id)
LEFT JOIN filled USING (course_id, row_no, col_no)
WHERE row_no >= 2
GROUP BY course_id, row_no, user_id
