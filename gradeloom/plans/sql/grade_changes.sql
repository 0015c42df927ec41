-- What the quiz points would do to each student's present cell.
WITH planned AS (
    SELECT course_id, row_no, user_id, max(points) AS new_points FROM grade_quiz GROUP BY ALL
)
SELECT course_id, row_no, p.user_id, cell_raw AS old_raw, points AS old_points, new_points,
    CASE
        WHEN coalesce(cell_raw, '') = '' AND new_points IS NULL THEN 'none'
        WHEN coalesce(cell_raw, '') = '' THEN 'added'
        WHEN new_points IS NULL THEN 'erased'
        WHEN points IS NULL THEN 'replaced_text'
        WHEN abs(new_points - points) <= 1e-9 THEN 'same'
        WHEN new_points > points THEN 'raised'
        ELSE 'lowered'
    END AS effect
FROM planned p
JOIN quiz_columns USING (course_id)
LEFT JOIN gradebook_cells USING (course_id, row_no, col_no)
