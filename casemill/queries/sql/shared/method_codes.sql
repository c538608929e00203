list_distinct(list_filter(string_split(mocodes, ' '), lambda code: code NOT IN ('', 'none')))
