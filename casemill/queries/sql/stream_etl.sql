{{csv_backfill_star}}
