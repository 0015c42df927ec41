-- The filled assignment cells of students.
SELECT course_id, row_no, col_no, user_id, assignment_id, cell_raw, points,
    points / nullif(points_possible, 0) AS fraction
FROM gradebook_cells JOIN assignment_catalog USING (course_id, col_no)
WHERE row_no >= 2 AND cell_raw IS NOT NULL
