-- What became of each course's attempts.
WITH inputs AS (
    SELECT course_id, count(DISTINCT path) AS files, count(*) AS input_rows,
        count(DISTINCT path) FILTER (reason IS NOT NULL) AS rejected_files,
        count(reason) AS rejected_rows
    FROM quiz_attempts LEFT JOIN rejected_quiz_files USING (course_id, path)
    GROUP BY course_id
)
SELECT course_id, files, input_rows, rejected_files, rejected_rows,
    count(v.valid) AS checked,
    count(*) FILTER (reasons[-1] = 'Submit after deadline') AS late,
    count(*) FILTER (reasons[-1] = 'Attendance') AS absent,
    count(*) FILTER (reasons[-1] = 'Quiz version mismatch') AS wrong_version,
    count(*) FILTER (v.valid) AS valid,
    count(*) FILTER (v.valid AND len(reasons) > 0) AS warned
FROM inputs LEFT JOIN attempt_verdicts v USING (course_id)
GROUP BY course_id, files, input_rows, rejected_files, rejected_rows
