try_cast(regexp_extract(text, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS BIGINT) IS NULL
