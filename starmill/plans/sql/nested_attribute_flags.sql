SELECT business_id, attribute, flag, value FROM attribute_flags
