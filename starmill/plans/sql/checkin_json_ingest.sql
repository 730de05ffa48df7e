SELECT business_id, date,
    coalesce(len(string_split(date, ', ')), 0) AS n_pieces,
    coalesce(len([
        piece FOR piece IN string_split(date, ', ')
        IF strftime(try_strptime(piece, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = piece AND piece >= '0001'
    ]), 0) AS n_valid
FROM delivered_checkins
