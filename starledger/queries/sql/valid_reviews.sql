SELECT * EXCLUDE (validation_error) FROM checked_reviews WHERE validation_error IS NULL
