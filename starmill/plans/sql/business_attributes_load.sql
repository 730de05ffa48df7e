WITH flags AS (
    SELECT business_id,
        bool_or(value) FILTER (attribute = 'BusinessParking' AND flag = 'garage') AS garage,
        bool_or(value) FILTER (attribute = 'BusinessParking' AND flag = 'street') AS street,
        bool_or(value) FILTER (attribute = 'BusinessParking' AND flag = 'validated') AS validated,
        bool_or(value) FILTER (attribute = 'BusinessParking' AND flag = 'lot') AS lot,
        bool_or(value) FILTER (attribute = 'BusinessParking' AND flag = 'valet') AS valet,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'romantic') AS romantic,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'intimate') AS intimate,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'touristy') AS touristy,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'hipster') AS hipster,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'divey') AS divey,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'classy') AS classy,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'trendy') AS trendy,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'upscale') AS upscale,
        bool_or(value) FILTER (attribute = 'Ambience' AND flag = 'casual') AS casual,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'dessert') AS dessert,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'latenight') AS latenight,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'lunch') AS lunch,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'dinner') AS dinner,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'brunch') AS brunch,
        bool_or(value) FILTER (attribute = 'GoodForMeal' AND flag = 'breakfast') AS breakfast
    FROM attribute_flags
    GROUP BY business_id
)
SELECT business_id, business_number AS attribute_id,
    attributes.AgesAllowed AS ages_allowed,
    attributes.Alcohol AS alcohol,
    attributes.BestNights AS best_nights,
    attributes.BikeParking AS bike_parking,
    attributes.BusinessAcceptsBitcoin AS business_accepts_bitcoin,
    attributes.BusinessAcceptsCreditCards AS business_accepts_credit_cards,
    attributes.ByAppointmentOnly AS by_appointment_only,
    attributes.BYOB AS byob,
    attributes.BYOBCorkage AS byob_corkage,
    attributes.Caters AS caters,
    attributes.CoatCheck AS coat_check,
    attributes.Corkage AS corkage,
    attributes.DietaryRestrictions AS dietary_restrictions,
    attributes.DogsAllowed AS dogs_allowed,
    attributes.DriveThru AS drive_thru,
    attributes.GoodForDancing AS good_for_dancing,
    attributes.GoodForKids AS good_for_kids,
    attributes.HappyHour AS happy_hour,
    attributes.HasTV AS has_tv,
    attributes.Music AS music,
    attributes.NoiseLevel AS noise_level,
    attributes.OutdoorSeating AS outdoor_seating,
    attributes.RestaurantsAttire AS restaurants_attire,
    attributes.RestaurantsDelivery AS restaurants_delivery,
    attributes.RestaurantsGoodForGroups AS restaurants_good_for_groups,
    attributes.RestaurantsPriceRange2 AS restaurants_price_range2,
    attributes.RestaurantsReservations AS restaurants_reservations,
    attributes.RestaurantsTableService AS restaurants_table_service,
    attributes.RestaurantsTakeOut AS restaurants_take_out,
    attributes.Smoking AS smoking,
    attributes.WheelchairAccessible AS wheelchair_accessible,
    attributes.WiFi AS wifi,
    flags.* EXCLUDE (business_id)
FROM numbered_food LEFT JOIN flags USING (business_id)
