-- The outcome of every import run.
SELECT run_id, r.course_id, path, kind, export_rows, status,
    CASE WHEN status = 'ok' THEN count(points) END AS graded
FROM checked_runs r LEFT JOIN run_cells USING (run_id)
GROUP BY run_id, r.course_id, path, kind, export_rows, status
