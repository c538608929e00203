SELECT *, (row_number() OVER (ORDER BY reports DESC, cell_y, cell_x))::INT AS position
FROM ({{shared/cell_counts}})
QUALIFY position <= 20
