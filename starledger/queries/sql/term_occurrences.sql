SELECT user_id, asin, unnest(terms) AS term FROM review_terms
