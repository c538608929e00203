SELECT *, {{shared/features}} FROM stored_reports
