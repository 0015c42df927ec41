-- What each accepted run leaves in the cell of each student, blanks included.
WITH results AS (
    SELECT run_id, row_no, points FROM import_problem_scores
    UNION ALL SELECT run_id, row_no, points FROM import_total_scores
)
SELECT course_id, row_no, col_no, run_id, run_at, max(points) AS points
FROM results JOIN checked_runs USING (run_id)
GROUP BY ALL
