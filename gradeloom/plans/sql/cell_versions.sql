-- Every value that a cell goes through: the exported one, then that of each accepted run.
SELECT course_id, row_no, col_no, run_id, run_at, points FROM run_cells
UNION ALL
SELECT course_id, row_no, col_no, NULL, NULL, points FROM gradebook_grades
