-- Every attempt with the values that its file name, score and time can be read as.
WITH pieces AS (
    SELECT *, string_split(string_split(path, '/')[-1], '.') AS piece
    FROM quiz_attempts
),
named AS (
    SELECT *,
        len(piece) >= 3
            AND regexp_full_match(piece[1], '[0-9]{1,2}')
            AND regexp_full_match(piece[2], '[0-9]{1,2}') AS well_formed,
        left(submitted_raw, -4) AS time_text
    FROM pieces
)
SELECT * EXCLUDE (piece, well_formed, time_text),
    CASE WHEN well_formed THEN TRY_CAST(piece[1] AS INTEGER) END AS day,
    CASE WHEN well_formed THEN TRY_CAST(piece[2] AS INTEGER) END AS hour,
    CASE WHEN well_formed THEN piece[3] END AS version,
    TIMESTAMP '2022-10-09' + to_days(IF(day = 1, 8, day)) + to_hours(hour) AS slot_start,
    TRY_CAST(regexp_extract(score_raw, '^ *(-?[0-9]{1,9}(\.[0-9]{1,9})?) *%? *$', 1) AS DOUBLE)
        / 100 AS score,
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND time_text NOT LIKE '0000%'
        THEN TRY_CAST(time_text AS TIMESTAMP)
    END AS submitted_at
FROM named
