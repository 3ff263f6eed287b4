SELECT * FROM checked_reviews WHERE validation_error IS NOT NULL
