SELECT business_id, year(stamp)::INTEGER AS year,
    row_number() OVER (ORDER BY bool_and(later), business_id, year(stamp)) AS year_id,
    count(*) FILTER (month(stamp) = 1) AS january,
    count(*) FILTER (month(stamp) = 2) AS february,
    count(*) FILTER (month(stamp) = 3) AS march,
    count(*) FILTER (month(stamp) = 4) AS april,
    count(*) FILTER (month(stamp) = 5) AS may,
    count(*) FILTER (month(stamp) = 6) AS june,
    count(*) FILTER (month(stamp) = 7) AS july,
    count(*) FILTER (month(stamp) = 8) AS august,
    count(*) FILTER (month(stamp) = 9) AS september,
    count(*) FILTER (month(stamp) = 10) AS october,
    count(*) FILTER (month(stamp) = 11) AS november,
    count(*) FILTER (month(stamp) = 12) AS december
FROM (SELECT *, false AS later FROM stamps UNION ALL SELECT *, true FROM delivered_stamps)
GROUP BY business_id, year(stamp)
