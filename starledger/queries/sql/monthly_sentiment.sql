SELECT year, month, sentiment_label, count(*) AS review_count FROM labelled_sample GROUP BY ALL
