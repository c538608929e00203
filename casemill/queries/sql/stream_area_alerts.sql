WITH firsts AS (
    SELECT seq, received_at, area AS areaid, date_occ AS dateocc
    FROM ({{shared/accepted_records}}) ANTI JOIN stored_reports USING (dr_no)
    QUALIFY seq = min(seq) OVER (PARTITION BY dr_no)
),
histories AS (
    SELECT areaid, count(*) AS history
    FROM stored_reports
    WHERE dateocc > (SELECT max(dateocc) - 365 FROM stored_reports)
    GROUP BY areaid
)
SELECT areaid, dateocc, greatest(3, ceil(2 * coalesce(history, 0) / 365))::BIGINT AS threshold,
    seq AS record_id, received_at AS alerted_at
FROM firsts LEFT JOIN histories USING (areaid)
WHERE dateocc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY areaid, dateocc ORDER BY seq) = threshold
