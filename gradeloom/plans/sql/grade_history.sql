-- Every change that a run makes to a cell.
WITH steps AS (
    SELECT *, points AS new_points,
        lag(points) OVER (
            PARTITION BY course_id, row_no, col_no ORDER BY run_at NULLS FIRST, run_id
        ) AS old_points
    FROM cell_versions
),
changes AS (
    SELECT *,
        CASE
            WHEN old_points IS NULL AND new_points IS NOT NULL THEN 'inserted'
            WHEN old_points IS NOT NULL AND new_points IS NULL THEN 'erased'
            WHEN abs(new_points - old_points) > 1e-9 THEN 'updated'
        END AS action
    FROM steps WHERE run_id IS NOT NULL
)
SELECT course_id, row_no, col_no, run_id, old_points, new_points, action, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY course_id, row_no, col_no ORDER BY run_at, run_id) AS valid_to
FROM changes
WHERE action IS NOT NULL
