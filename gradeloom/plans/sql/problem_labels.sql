-- Each problem's first counted title and the standard question that it names.
SELECT course_id, path, problem_id, problem_title AS title,
    CASE
        WHEN problem_title ILIKE '%functions%' THEN 'Functions'
        WHEN problem_title ILIKE '%conditional%' THEN 'Conditional'
        WHEN problem_title ILIKE '%debugging%' THEN 'Debugging'
        WHEN problem_title ILIKE '%loops%' THEN 'Loops'
        WHEN problem_title ILIKE '%indexing%' THEN 'Indexing'
        WHEN problem_title ILIKE '%plotting%' THEN 'Plotting'
    END AS question
FROM counted_attempts
QUALIFY row_number() OVER (PARTITION BY course_id, path, problem_id ORDER BY row_no) = 1
