WITH tidied AS (
    SELECT dr_no, part_1_2, vict_age, {{shared/export_dates_and_text}}
    FROM typed_reports
    WHERE dr_no IS NOT NULL
),
counted AS (
    SELECT coalesce(part_1_2, 0) AS part_1_2,
        CASE WHEN vict_age BETWEEN 1 AND 17 THEN '1-17'
             WHEN vict_age BETWEEN 18 AND 29 THEN '18-29'
             WHEN vict_age BETWEEN 30 AND 44 THEN '30-44'
             WHEN vict_age BETWEEN 45 AND 64 THEN '45-64'
             WHEN vict_age BETWEEN 65 AND 110 THEN '65-110'
             ELSE 'unknown' END AS age_band,
        coalesce(vict_sex, 'unknown') AS vict_sex, coalesce(vict_descent, 'unknown') AS vict_descent,
        count(DISTINCT dr_no) AS reports
    FROM tidied
    GROUP BY ALL
)
SELECT *, reports / sum(reports) OVER (PARTITION BY part_1_2) AS share FROM counted
