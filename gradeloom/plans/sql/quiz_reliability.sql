-- Cronbach's alpha of each file.
WITH variances AS (
    SELECT course_id, path, count(*) AS sittings,
        var_pop(score) AS score_var, var_pop(score_sum) AS sum_var
    FROM score_cells GROUP BY course_id, path, problem_id
)
SELECT course_id, path, max(sittings) AS sittings, count(*) AS problems,
    CASE
        WHEN count(*) >= 2 AND max(sum_var) >= 1e-12
        THEN count(*) / (count(*) - 1) * (1 - sum(score_var) / max(sum_var))
    END AS alpha
FROM variances
GROUP BY course_id, path
