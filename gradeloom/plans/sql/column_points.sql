-- Every gradebook column with its points possible.
SELECT h.*, c.points AS points_possible
FROM gradebook_columns h
LEFT JOIN gradebook_cells c ON c.course_id = h.course_id AND c.col_no = h.col_no AND c.row_no = 1
