-- Per-problem export rows with their score as a fraction.
SELECT *,
    TRY_CAST(regexp_extract(score_raw, '^ *(-?[0-9]{1,9}(\.[0-9]{1,9})?) *%? *$', 1) AS DOUBLE)
        / 100 AS score
FROM problem_scores
