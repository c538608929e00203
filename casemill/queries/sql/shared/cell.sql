floor(round(lat * 10000) / 100)::BIGINT AS cell_y, floor(round(lon * 10000) / 100)::BIGINT AS cell_x
