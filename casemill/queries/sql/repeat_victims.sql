SELECT dr_no, victid, row_number() OVER history AS nth, lag(dr_no) OVER history AS previous_dr_no,
    (dateocc - lag(dateocc) OVER history)::INT AS gap_days,
    count(*) OVER (
        PARTITION BY victid ORDER BY dateocc
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS prior_year
FROM stored_reports
WHERE victid <> 0 AND dateocc IS NOT NULL
WINDOW history AS (PARTITION BY victid ORDER BY dateocc, timeocc, dr_no)
