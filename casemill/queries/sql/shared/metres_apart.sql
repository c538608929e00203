-- The great-circle distance between the rows `a` and `b`.
2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))
