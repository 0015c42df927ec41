-- Welch's t statistic of each version against its course's other versions.
WITH own AS (
    SELECT course_id, version, count(*) AS size, avg(total) AS mean, var_samp(total) AS spread
    FROM sitting_totals GROUP BY ALL
),
rest AS (
    SELECT own.course_id, own.version,
        count(total) AS size, avg(total) AS mean, var_samp(total) AS spread
    FROM own LEFT JOIN sitting_totals s ON s.course_id = own.course_id AND s.version <> own.version
    GROUP BY ALL
)
SELECT course_id, version, own.size AS sittings, own.mean AS mean_total,
    sqrt(own.spread) AS sd_total, rest.size AS other_sittings, rest.mean AS other_mean,
    CASE
        WHEN own.spread / own.size + rest.spread / rest.size >= 1e-12
        THEN (own.mean - rest.mean) / sqrt(own.spread / own.size + rest.spread / rest.size)
    END AS t_value
FROM own JOIN rest USING (course_id, version)
