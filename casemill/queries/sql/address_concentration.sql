WITH addresses AS (
    SELECT {{shared/address}} AS address, count(*) AS reports,
        min(dateocc) AS first_date, max(dateocc) AS last_date
    FROM stored_reports
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT *, rank() OVER (ORDER BY reports DESC) AS address_rank,
    sum(reports) OVER (ORDER BY reports DESC) / sum(reports) OVER () AS cumulative_share
FROM addresses
