-- The data lines of each course's quiz import file.
WITH lines AS (
    SELECT course_id, row_no, NULL AS roster_row, student, id, user_id, login_id, section, header,
        cells[col_no + 1] AS meta_text, NULL AS points
    FROM gradebook JOIN quiz_columns USING (course_id) WHERE row_no IN (0, 1)
    UNION ALL
    SELECT course_id, row_no, roster_row, student, id, user_id, login_id, section, header,
        NULL, points
    FROM grade_quiz
)
SELECT course_id, '20221020T090000_' || regexp_replace(header, '[/:]', '_', 'g') AS output_name,
    row_number() OVER (PARTITION BY course_id ORDER BY row_no, roster_row) - 1 AS line_no,
    nullif(student, '') AS student, nullif(id, '') AS id, nullif(user_id, '') AS user_id,
    nullif(login_id, '') AS login_id, nullif(section, '') AS section,
    nullif(meta_text, '') AS meta_text, points
FROM lines
