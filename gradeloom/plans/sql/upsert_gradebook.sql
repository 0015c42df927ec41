-- The cells that hold points after all accepted runs.
SELECT course_id, row_no, col_no, points, run_id
FROM cell_versions
QUALIFY points IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY course_id, row_no, col_no ORDER BY run_at DESC NULLS LAST, run_id DESC
)
