SELECT business_number AS schedule_id, attributes.Open24Hours AS open_24_hours,
    hours.Monday AS monday,
    hours.Tuesday AS tuesday,
    hours.Wednesday AS wednesday,
    hours.Thursday AS thursday,
    hours.Friday AS friday,
    hours.Saturday AS saturday,
    hours.Sunday AS sunday
FROM numbered_food
