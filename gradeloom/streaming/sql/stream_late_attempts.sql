-- Every pairing of an attempt and an attendance line that is past its cutoff, in any file.
SELECT course_id, path, row_no, email, submitted_at, cutoff,
    (epoch_us(submitted_at) - epoch_us(cutoff)) / 1e6 AS seconds_past_due
FROM paired_attempts
WHERE submitted_at > cutoff
