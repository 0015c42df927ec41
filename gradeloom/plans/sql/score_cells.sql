-- Each sitting's score on every problem of its file, 0 where it has none, and the sitting's sum.
SELECT course_id, path, email, problem_id, s.version, question, total,
    coalesce(b.score, 0) AS score,
    sum(coalesce(b.score, 0)) OVER (PARTITION BY course_id, path, email) AS score_sum
FROM sitting_totals s
JOIN problem_labels USING (course_id, path)
LEFT JOIN best_scores b USING (course_id, path, email, problem_id)
