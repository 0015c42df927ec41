-- The columns whose header carries a six-digit assignment id.
SELECT course_id, col_no, header, regexp_extract(header, '\(([0-9]{6})\)', 1) AS assignment_id,
    CAST(row_number() OVER (PARTITION BY course_id ORDER BY header, col_no) AS INTEGER) AS menu_no,
    points_possible
FROM column_points
WHERE regexp_matches(header, '\([0-9]{6}\)')
