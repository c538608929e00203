try_strptime(regexp_extract(text, {{shared/date_pattern}}, 1), '%m/%d/%Y') IS NULL
