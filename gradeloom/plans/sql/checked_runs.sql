-- Every import run with its export's kind, its column and its status.
WITH per_problem AS (
    SELECT course_id, path, count(*) AS size, count(score) < count(*) AS bad_score,
        count(*) FILTER (email IS NOT NULL AND problem_id IS NOT NULL)
            > count(DISTINCT (email, problem_id))
                FILTER (email IS NOT NULL AND problem_id IS NOT NULL) AS repeated
    FROM typed_problem_scores GROUP BY course_id, path
),
totals AS (
    SELECT course_id, path, count(*) AS size, count(user_id) > count(DISTINCT user_id) AS repeated
    FROM total_scores GROUP BY course_id, path
)
SELECT r.run_id, r.course_id, r.path, r.run_at, a.col_no, a.header, a.points_possible,
    CASE WHEN p.size > 0 THEN 'per_problem' WHEN t.size > 0 THEN 'totals' END AS kind,
    coalesce(p.size, t.size, 0) AS export_rows,
    CASE
        WHEN a.status <> 'ok' THEN a.status
        WHEN coalesce(p.size, t.size) IS NULL THEN 'unknown_export'
        WHEN p.bad_score THEN 'bad_score'
        WHEN coalesce(p.repeated, t.repeated) THEN 'repeated_key'
        ELSE 'ok'
    END AS status
FROM import_runs r
JOIN resolve_assignments a ON a.run_id = r.run_id
LEFT JOIN per_problem p ON p.course_id = r.course_id AND p.path = r.path
LEFT JOIN totals t ON t.course_id = r.course_id AND t.path = r.path
