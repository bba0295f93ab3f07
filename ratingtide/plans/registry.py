"""Every named job, for the command line and for callers choosing jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratingtide.plans import catalog, ingest, learn, market, numeric, reviews, social, streams, study, text

JOBS: dict[str, Callable[..., DataFrame]] = {
    # products and reviews
    "company_products": reviews.company_products,
    "company_products_substring": reviews.company_products_substring,
    "window_reviews": reviews.window_reviews,
    "reviews_mentioning_company": reviews.reviews_mentioning_company,
    "company_reviews": reviews.company_reviews,
    "review_examples": reviews.review_examples,
    "review_sample": reviews.review_sample,
    "count_ratings": reviews.count_ratings,
    "count_ratings_within_time_limit": reviews.count_ratings_within_time_limit,
    "review_count": reviews.review_count,
    "avg_rating": reviews.avg_rating_by,
    "avg_rating_overall": reviews.avg_rating_overall,
    "avg_rating_by_review_time": reviews.avg_rating_by_review_time,
    "reviewer_activity_skew": reviews.reviewer_activity_skew,
    "distinct_reviewers_approx": reviews.distinct_reviewers_approx,
    "reviewer_sessions": reviews.reviewer_sessions,
    "product_review_digest": reviews.product_review_digest,
    # share prices
    "stock_history": market.stock_history,
    "avg_close": market.avg_close,
    "rating_vs_stock": market.rating_vs_stock,
    "rating_stock_pct_change": market.rating_stock_pct_change,
    "multi_company_series": market.multi_company_series,
    "multi_company_wide": market.multi_company_wide,
    "multi_company_by_year_month": market.multi_company_by_year_month,
    "multi_company_by_10days": market.multi_company_by_10days,
    "rating_close_correlation": market.rating_close_correlation,
    "rating_close_confidence": market.rating_close_confidence,
    "company_scorecard": market.company_scorecard,
    "company_quote_coverage": market.company_quote_coverage,
    "company_monthly_ratings": market.company_monthly_ratings,
    "company_rating_volatility": market.company_rating_volatility,
    "company_study": study.company_study,
    # texts
    "word_count": text.word_count,
    "top_words": text.top_words,
    "inverted_index": text.inverted_index,
    "inverted_index_postings": text.inverted_index_postings,
    "book_keywords": text.book_keywords,
    "common_words": text.common_words,
    "book_vocabulary_stats": text.book_vocabulary_stats,
    "review_top_words_by_rating": text.review_top_words_by_rating,
    "index_book_words": text.index_book_words,
    "book_phrase_search": text.book_phrase_search,
    # tweets
    "top_hashtags": social.top_hashtags,
    "frequent_hashtags": social.frequent_hashtags,
    "top_users": social.top_users,
    "hashtag_counts_by_day": social.hashtag_counts_by_day,
    "hashtag_distinct_users_approx": social.hashtag_distinct_users_approx,
    "brand_mentions_in_tweets": social.brand_mentions_in_tweets,
    "hashtag_key_skew": social.hashtag_key_skew,
    "summarise_hashtags": social.summarise_hashtags,
    "hashtag_heavy_hitters": social.hashtag_heavy_hitters,
    # catalogue
    "co_purchase_counts": catalog.co_purchase_counts,
    "most_co_purchased_product": catalog.most_co_purchased_product,
    "most_co_purchased_record": catalog.most_co_purchased_record,
    "sales_rank_histogram": catalog.sales_rank_histogram,
    "sales_rank_histogram_by_category": catalog.sales_rank_histogram_by_category,
    "product_price_quantiles": catalog.product_price_quantiles,
    "co_purchase_pagerank": catalog.co_purchase_pagerank,
    "co_purchase_pagerank_top": catalog.co_purchase_pagerank_top,
    "category_ratings": catalog.category_ratings,
    "co_purchase_components": catalog.co_purchase_components,
    "review_key_skew": catalog.review_key_skew,
    "company_products_misspelt": catalog.company_products_misspelt,
    "co_purchase_bundles": catalog.co_purchase_bundles,
    "co_purchase_triangles": catalog.co_purchase_triangles,
    # integer batches
    "global_max": numeric.global_max,
    "global_sort": numeric.global_sort,
    "batch_integer_stats": numeric.batch_integer_stats,
    # typed tables
    "load_products": ingest.load_products,
    "load_reviews": ingest.load_reviews,
    "load_quotes": ingest.load_quotes,
    "load_book_pages": ingest.load_book_pages,
    "load_number_batches": ingest.load_number_batches,
    "dedupe_reviews": ingest.dedupe_reviews,
    "load_raw_files": ingest.load_raw_files,
    "catalogue_merge": catalog.catalogue_merge,
    "input_faults_report": ingest.input_faults_report,
    # streams
    "load_tweets": streams.load_tweets,
    "product_rating_stream": streams.product_rating_stream,
    "streaming_company_daily_rating": streams.streaming_company_daily_rating,
    "trending_hashtags_hourly_stream": streams.trending_hashtags_hourly_stream,
    "user_tweet_counts_stream": streams.user_tweet_counts_stream,
    "tweets_before_reviews_stream": streams.tweets_before_reviews_stream,
    # learning
    "rating_from_review_text": learn.rating_from_review_text,
    "product_recommender": learn.product_recommender,
}
