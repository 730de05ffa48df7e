"""Explicit schemas for the review site's source data, and column names used in the star schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The categories that classify a business as a food business.
FOOD_CATEGORIES = ("Food", "Fast Food")

# The natural key of a location.
LOCATION_COLUMNS = ("latitude", "longitude", "state", "city", "postal_code", "address")

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Maps source attribute fields to their string columns in the attributes table.
ATTRIBUTE_COLUMNS = {
    "AgesAllowed": "ages_allowed",
    "Alcohol": "alcohol",
    "BestNights": "best_nights",
    "BikeParking": "bike_parking",
    "BusinessAcceptsBitcoin": "business_accepts_bitcoin",
    "BusinessAcceptsCreditCards": "business_accepts_credit_cards",
    "ByAppointmentOnly": "by_appointment_only",
    "BYOB": "byob",
    "BYOBCorkage": "byob_corkage",
    "Caters": "caters",
    "CoatCheck": "coat_check",
    "Corkage": "corkage",
    "DietaryRestrictions": "dietary_restrictions",
    "DogsAllowed": "dogs_allowed",
    "DriveThru": "drive_thru",
    "GoodForDancing": "good_for_dancing",
    "GoodForKids": "good_for_kids",
    "HappyHour": "happy_hour",
    "HasTV": "has_tv",
    "Music": "music",
    "NoiseLevel": "noise_level",
    "OutdoorSeating": "outdoor_seating",
    "RestaurantsAttire": "restaurants_attire",
    "RestaurantsDelivery": "restaurants_delivery",
    "RestaurantsGoodForGroups": "restaurants_good_for_groups",
    "RestaurantsPriceRange2": "restaurants_price_range2",
    "RestaurantsReservations": "restaurants_reservations",
    "RestaurantsTableService": "restaurants_table_service",
    "RestaurantsTakeOut": "restaurants_take_out",
    "Smoking": "smoking",
    "WheelchairAccessible": "wheelchair_accessible",
    "WiFi": "wifi",
}

# Dictionary attributes and their keys, which are flattened into boolean columns in the attributes table.
ATTRIBUTE_FLAGS = {
    "BusinessParking": ("garage", "street", "validated", "lot", "valet"),
    "Ambience": (
        "romantic",
        "intimate",
        "touristy",
        "hipster",
        "divey",
        "classy",
        "trendy",
        "upscale",
        "casual",
    ),
    "GoodForMeal": ("dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"),
}

ATTRIBUTE_FIELDS = tuple(sorted([*ATTRIBUTE_COLUMNS, *ATTRIBUTE_FLAGS, "Open24Hours"]))
DICTIONARY_ATTRIBUTES = (*ATTRIBUTE_FLAGS, "BestNights", "Music", "DietaryRestrictions")
PLAIN_ATTRIBUTES = tuple(
    field for field in ATTRIBUTE_FIELDS if field not in DICTIONARY_ATTRIBUTES
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _record(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_string_struct(field_names: Iterable[str]) -> StructType:
    return _record(**dict.fromkeys(field_names, _TEXT))


BUSINESS_SCHEMA = _record(
    business_id=_TEXT,
    name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    postal_code=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    stars=_DOUBLE,
    review_count=_LONG,
    attributes=_build_string_struct(ATTRIBUTE_FIELDS),
    categories=_TEXT,
    hours=_build_string_struct(WEEKDAYS),
)
USER_SCHEMA = _record(
    user_id=_TEXT,
    name=_TEXT,
    average_stars=_DOUBLE,
    cool=_INT,
    fans=_INT,
    funny=_INT,
    useful=_INT,
    review_count=_INT,
)
REVIEW_SCHEMA = _record(
    review_id=_TEXT,
    user_id=_TEXT,
    business_id=_TEXT,
    cool=_INT,
    funny=_INT,
    useful=_INT,
    stars=_INT,
    text=_TEXT,
    date=DateType(),
)
TIP_SCHEMA = _record(
    business_id=_TEXT, compliment_count=_INT, date=DateType(), text=_TEXT, user_id=_TEXT
)
CHECKIN_SCHEMA = _record(business_id=_TEXT, date=_TEXT)
ERASURE_REQUEST_SCHEMA = _record(
    request_id=_LONG, user_id=_TEXT, requested_at=TimestampNTZType()
)

# One raw, unparsed record from an input file.
LINE_SCHEMA = _record(line_id=_LONG, file_name=_TEXT, line=_TEXT)

# A change log row consists of these CDC metadata columns followed by the record's full after-image.
CHANGE_SCHEMA = _record(
    change_id=_LONG,
    op=_TEXT,
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)
BUSINESS_CHANGE_SCHEMA = StructType(CHANGE_SCHEMA.fields + BUSINESS_SCHEMA.fields)
REVIEW_CHANGE_SCHEMA = StructType(CHANGE_SCHEMA.fields + REVIEW_SCHEMA.fields)
