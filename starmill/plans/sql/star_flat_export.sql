WITH flat AS (
    SELECT review_id, is_tip, f.user_id, f.business_id, date, f.stars, state, city,
        attributes.RestaurantsPriceRange2 AS price_range,
        array_to_string(list_sort([c FOR c IN list_distinct(string_split(k.categories, ', ')) IF c <> '']), ', ') AS categories,
        [hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday][isodow(date)] AS day_hours,
        if(date IS NULL, NULL, coalesce(n, 0)) AS month_checkins,
        fans AS user_fans, text
    FROM feedback f
    JOIN kept k USING (business_id)
    LEFT JOIN site_users USING (user_id)
    LEFT JOIN (SELECT business_id, last_day(stamp) AS month_end, count(*) AS n FROM stamps GROUP BY ALL) visits
        ON visits.business_id = f.business_id AND month_end = last_day(date)
),
one_line AS (
    SELECT is_tip, date, stars, month_checkins, user_fans,
        nullif(translate(COLUMNS('.*_id|state|city|price_range|categories|day_hours|text'), chr(10) || chr(13), ''), 'NULL') AS "\0"
    FROM flat
)
SELECT review_id, is_tip, user_id, business_id, date, stars, state, city, price_range, categories, day_hours,
    month_checkins, user_fans, text
FROM one_line
