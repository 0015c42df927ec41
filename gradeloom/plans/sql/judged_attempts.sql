-- The pairings of accepted files with their failures, up to the first enforced one.
SELECT *,
    submitted_at > cutoff AS late,
    NOT (late OR (absent AND enforce_attendance) OR (wrong_version AND enforce_version)) AS valid,
    list_concat(
        IF(late, ['Submit after deadline'], []),
        IF(NOT late AND absent, ['Attendance' || IF(enforce_attendance, '', ' (ignored)')], []),
        IF(
            NOT late AND NOT (absent AND enforce_attendance) AND wrong_version,
            ['Quiz version mismatch' || IF(enforce_version, '', ' (ignored)')],
            []
        )
    ) AS reasons
FROM paired_attempts
WHERE NOT rejected
