CASE WHEN timeocc < 600 THEN 'night' WHEN timeocc < 1200 THEN 'morning'
     WHEN timeocc < 1800 THEN 'afternoon' ELSE 'evening' END
