-- The column that each quiz and each import run writes to.
WITH requests AS (
    SELECT 'quiz' AS kind, course_id, CAST(NULL AS BIGINT) AS run_id, quiz_assignment_id AS wanted
    FROM courses
    UNION ALL
    SELECT 'import', course_id, run_id, assignment_id FROM import_runs
)
SELECT r.*, col_no, header, points_possible,
    CASE
        WHEN col_no IS NULL THEN 'no_column' WHEN points_possible IS NULL THEN 'no_points' ELSE 'ok'
    END AS status
FROM requests r
LEFT JOIN column_points c ON c.course_id = r.course_id AND instr(header, wanted) > 1
QUALIFY row_number() OVER (PARTITION BY kind, r.course_id, run_id ORDER BY col_no) = 1
