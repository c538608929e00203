(timeocc BETWEEN 0 AND 2359 AND timeocc % 100 < 60)
