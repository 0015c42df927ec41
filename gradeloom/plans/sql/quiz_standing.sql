-- Each person's rank in their course, and their percentile there and overall.
SELECT course_id, email, best_total,
    rank() OVER (PARTITION BY course_id ORDER BY round(best_total, 9) DESC) AS course_rank,
    cume_dist() OVER (PARTITION BY course_id ORDER BY round(best_total, 9)) AS course_percentile,
    cume_dist() OVER (ORDER BY round(best_total, 9)) AS overall_percentile
FROM best_quiz_totals
