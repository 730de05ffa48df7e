-- Names that the statements in the sql folders share.
WITH food AS (
    SELECT * FROM businesses WHERE list_has_any(string_split(categories, ', '), ['Food', 'Fast Food'])
),
kept AS (
    SELECT * FROM food
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND state IS NOT NULL
        AND city IS NOT NULL AND postal_code IS NOT NULL AND address IS NOT NULL
),
numbered_food AS (
    SELECT *,
        row_number() OVER (ORDER BY business_id) AS business_number,
        dense_rank() OVER (
            ORDER BY latitude NULLS FIRST, longitude NULLS FIRST, state NULLS FIRST,
                city NULLS FIRST, postal_code NULLS FIRST, address NULLS FIRST
        ) AS location_id
    FROM food
),
food_pieces AS (
    SELECT business_id, unnest(string_split(categories, ', ')) AS name FROM food
),
food_categories AS (
    SELECT DISTINCT business_id, name AS category FROM food_pieces WHERE name <> ''
),
attribute_texts AS (
    UNPIVOT (SELECT business_id, attributes.* FROM businesses)
    ON COLUMNS(* EXCLUDE (business_id)) INTO NAME attribute VALUE text
),
attribute_flags AS (
    SELECT business_id, attribute, flag,
        CASE arg_max(written, position)
            WHEN 'True' THEN true WHEN 'true' THEN true WHEN 'False' THEN false WHEN 'false' THEN false
        END AS value
    FROM (
        SELECT business_id, attribute,
            unnest(regexp_extract_all(text, entry, 1)) AS flag,
            unnest(regexp_extract_all(text, entry, 2)) AS written,
            generate_subscripts(regexp_extract_all(text, entry), 1) AS position
        FROM (SELECT *, $$['"]([^'"]*)['"]\s*:\s*(u?'[^']*'|"[^"]*"|[^\s,}]+)$$ AS entry FROM attribute_texts)
        WHERE attribute IN ('BusinessParking', 'Ambience', 'GoodForMeal', 'BestNights', 'Music', 'DietaryRestrictions')
            AND trim(text) LIKE '{%}'
    )
    GROUP BY business_id, attribute, flag
),
opening_days AS (
    SELECT business_id, weekday,
        coalesce(regexp_full_match(text, '\d\d?:\d\d?-\d\d?:\d\d?')
            AND greatest(n[1], n[3]) < 24 AND greatest(n[2], n[4]) < 60, false) AS readable,
        CASE WHEN readable THEN n[1] * 60 + n[2] END AS open_minute,
        CASE WHEN readable THEN n[3] * 60 + n[4] END AS close_minute,
        close_minute - open_minute + CASE WHEN close_minute <= open_minute THEN 1440 ELSE 0 END AS minutes_open
    FROM (
        SELECT *, [try_cast(part AS INTEGER) FOR part IN regexp_split_to_array(text, '[:-]')] AS n
        FROM (
            SELECT business_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
                unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                    hours.Friday, hours.Saturday, hours.Sunday]) AS text
            FROM businesses
        )
        WHERE text IS NOT NULL
    )
),
feedback AS (
    SELECT *, false AS is_tip FROM reviews
    UNION ALL BY NAME
    SELECT user_id, business_id, text, date, true AS is_tip FROM tips
),
tip_prefix AS (
    SELECT rpad('tip:', coalesce(max(length(review_id)) + 1, 4)::INTEGER, '0') FROM reviews WHERE review_id LIKE 'tip:%'
),
keyed_feedback AS (
    SELECT *, false AS is_tip FROM reviews
    UNION ALL BY NAME
    SELECT (FROM tip_prefix) || digest || '-' || row_number() OVER (PARTITION BY digest) AS review_id,
        user_id, business_id, text, date, true AS is_tip
    FROM (
        SELECT *, left(sha256(array_to_string([
            coalesce(strlen(v) || ':' || v, '-')
            FOR v IN [business_id, compliment_count::VARCHAR, date::VARCHAR, text, user_id]
        ], '')), 32) AS digest
        FROM tips
    )
),
stamps AS (
    SELECT business_id, try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS stamp
    FROM (SELECT business_id, unnest(string_split(date, ', ')) AS piece FROM checkins)
    WHERE strftime(stamp, '%Y-%m-%d %H:%M:%S') = piece AND year(stamp) > 0
),
dated_events AS (
    SELECT business_id, date, if(is_tip, 'tip', 'review') AS kind FROM feedback WHERE date IS NOT NULL
    UNION ALL
    SELECT business_id, stamp::DATE, 'checkin' FROM stamps
),
month_rows AS (
    SELECT business_id, year(stamp)::INTEGER AS year,
        row_number() OVER (ORDER BY business_id, year(stamp)) AS year_id,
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
    FROM stamps
    GROUP BY business_id, year(stamp)
),
json_lines AS (
    SELECT *, CASE WHEN json_type(object, '$.business_id') = 'VARCHAR'
        THEN nullif(object ->> '$.business_id', '') END AS business_id
    FROM (
        SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
        FROM (
            SELECT 'business_lines' AS source, * FROM business_lines
            UNION ALL
            SELECT 'checkin_lines', * FROM checkin_lines
        )
    )
),
delivered_businesses AS (
    SELECT line_id, line, business_id,
        object ->> '$.name' AS name,
        object ->> '$.address' AS address,
        object ->> '$.city' AS city,
        object ->> '$.state' AS state,
        object ->> '$.postal_code' AS postal_code,
        try_cast(regexp_extract((object -> '$.latitude')::VARCHAR, '^-?\d.*') AS DOUBLE) AS latitude,
        try_cast(regexp_extract((object -> '$.longitude')::VARCHAR, '^-?\d.*') AS DOUBLE) AS longitude,
        try_cast(regexp_extract((object -> '$.stars')::VARCHAR, '^-?\d.*') AS DOUBLE) AS stars,
        try_cast(regexp_extract((object -> '$.review_count')::VARCHAR, '^-?\d+$') AS BIGINT) AS review_count,
        object ->> '$.categories' AS categories,
        object ->> '$.attributes.WiFi' AS wifi,
        object ->> '$.attributes.BusinessParking' AS business_parking,
        object ->> '$.hours.Monday' AS monday
    FROM json_lines
    WHERE source = 'business_lines' AND business_id IS NOT NULL
),
delivered_checkins AS (
    SELECT business_id, CASE WHEN json_type(object, '$.date') = 'VARCHAR' THEN object ->> '$.date' END AS date
    FROM json_lines
    WHERE source = 'checkin_lines' AND business_id IS NOT NULL
),
delivered_stamps AS (
    SELECT business_id, try_strptime(piece, '%Y-%m-%d %H:%M:%S') AS stamp
    FROM (SELECT business_id, unnest(string_split(date, ', ')) AS piece FROM delivered_checkins)
    WHERE strftime(stamp, '%Y-%m-%d %H:%M:%S') = piece AND year(stamp) > 0
),
tip_fields AS (
    SELECT *, [
        nullif(if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), nullif(f, '')), 'NULL')
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM tip_lines
    WHERE line NOT IN ('', 'business_id,compliment_count,date,text,user_id')
),
delivered_tips AS (
    SELECT line_id, file_name, line,
        fields[1] AS business_id,
        try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS INTEGER) AS compliment_count,
        try_cast(regexp_extract(fields[3], '^(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3])(:[0-5]\d){2})?$', 1) AS DATE) AS date,
        fields[4] AS text,
        fields[5] AS user_id,
        CASE
            WHEN len(fields) <> 5 THEN 'field_count'
            WHEN fields[2] <> '' AND compliment_count IS NULL THEN 'bad_count'
            WHEN fields[3] <> '' AND date IS NULL THEN 'bad_date'
        END AS reason
    FROM tip_fields
),
changed_food AS (
    SELECT * FROM business_changes
    WHERE op <> 'delete' AND list_has_any(string_split(categories, ', '), ['Food', 'Fast Food'])
),
last_business_changes AS (
    SELECT * FROM business_changes
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY changed_at DESC, change_id DESC) = 1
),
current_businesses AS (
    SELECT * FROM businesses ANTI JOIN business_changes USING (business_id)
    UNION ALL BY NAME
    SELECT * FROM last_business_changes WHERE op <> 'delete'
),
current_food AS (
    SELECT * FROM current_businesses WHERE list_has_any(string_split(categories, ', '), ['Food', 'Fast Food'])
),
current_reviews AS (
    SELECT * FROM reviews ANTI JOIN review_changes USING (review_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
),
mapped AS (
    SELECT business_id, stars, radians(latitude) AS north, radians(longitude) AS east
    FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
),
-- All pairs of businesses within about 600 metres of latitude.
distances AS (
    SELECT a.business_id, b.business_id AS other_id, b.stars AS other_stars,
        2 * 6371000 * asin(least(1, sqrt(
            sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
        ))) AS metres
    FROM mapped a JOIN mapped b ON b.north BETWEEN a.north - 1e-4 AND a.north + 1e-4
    WHERE a.business_id <> b.business_id
),
star_row_counts AS (
    SELECT 'business' AS table_name, count(*) AS row_count FROM kept
    UNION ALL SELECT 'review', count(*) FROM feedback SEMI JOIN kept USING (business_id)
    UNION ALL SELECT 'users', count(*) FROM site_users
    UNION ALL SELECT 'businessCategories', count(*) FROM food_pieces
    UNION ALL SELECT 'categories', count(DISTINCT name) FROM food_pieces
    UNION ALL SELECT unnest(['year', 'month']), count(*) FROM month_rows
    UNION ALL SELECT unnest(['attributes', 'schedule']), count(*) FROM food
    UNION ALL SELECT 'location', count(DISTINCT location_id) FROM numbered_food
)
