"""ratingtide: PySpark jobs relating product reviews to share prices, with text, tweet, catalogue and integer-batch analytics."""
