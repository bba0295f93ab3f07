"""The leading hashtags of any span of days, from a small summary of each day.

A day's summary tracks a bounded number of tags, whatever the day holds. Its
estimates are never too low, and too high by a small share of all uses at most,
also after summaries of many days are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingtide.functions.text import entity_tags
from ratingtide.operators.social import tweet_day

# Tags tracked in a summary. Estimates exceed the truth by at most 3.5 / 4096 of all uses, 0.09 %.
TRACKED = 2000
SUMMARIES = (
    "day date, uses long, tags struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"
)


def daily_summaries(tweets: DataFrame) -> DataFrame:
    """``day, uses, tags``: per UTC day all uses of extracted hashtags, and the summary of which they were."""
    used = tweets.select(tweet_day().alias("day"), F.explode(entity_tags("entities")).alias("tag"))
    tracked = F.call_function("approx_top_k_accumulate", F.col("tag"), F.lit(TRACKED))
    return used.groupBy("day").agg(F.count(F.lit(1)).alias("uses"), tracked.alias("tags"))


def leading_hashtags(summaries: DataFrame, span: Column, share: float = 0.01) -> DataFrame:
    """``span, hashtag, uses`` for the leading tags of each span of days, such as a month of ``day``.

    Every tag with at least ``share`` of the span's uses is there, and none with
    less than half of that. ``uses`` is an estimate as described above.
    """
    if not 0.0025 <= share <= 1:
        raise ValueError("summaries tell tags with a quarter of a percent of all uses or more")
    merged = summaries.groupBy(span.alias("span")).agg(
        F.sum("uses").alias("all_uses"), F.call_function("approx_top_k_combine", F.col("tags")).alias("tags")
    )
    # No more than this many tags can have three quarters of the share, even with estimates a little high.
    most = F.lit(min(TRACKED, int(2 / share)))
    tops = merged.select("span", "all_uses", F.explode(F.call_function("approx_top_k_estimate", F.col("tags"), most)).alias("top"))
    enough = F.col("top.count") >= 0.75 * share * F.col("all_uses")
    return tops.filter(enough).select("span", F.col("top.item").alias("hashtag"), F.col("top.count").alias("uses"))
