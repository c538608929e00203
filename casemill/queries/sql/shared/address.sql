-- DuckDB upper-cases letter by letter, whereas Unicode turns a sharp s into two letters.
nullif(nullif(upper(replace(trim(location, ' '), 'ß', 'ss')), ''), 'UNKNOWN')
