-- Entered attendance rows, followed on each sheet by the students it lacks.
WITH expected AS (
    SELECT course_id, practical AS sheet, email, min(line_no) AS line_no
    FROM build_attendance_sheets WHERE email IS NOT NULL GROUP BY ALL
),
ends AS (SELECT course_id, sheet, max(row_no) AS last_row FROM attendance GROUP BY ALL)
SELECT course_id, sheet, row_no, email, present_raw, time_out_raw, comments,
    IF(line_no IS NULL, 'unlisted', 'kept') AS action
FROM attendance LEFT JOIN expected USING (course_id, sheet, email)
UNION ALL
SELECT course_id, sheet,
    coalesce(last_row, -1) + row_number() OVER (PARTITION BY course_id, sheet ORDER BY line_no),
    email, NULL, NULL, NULL, 'added'
FROM expected
LEFT JOIN ends USING (course_id, sheet)
ANTI JOIN attendance USING (course_id, sheet, email)
