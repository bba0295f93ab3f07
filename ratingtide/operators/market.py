"""Share-price operators and the rating-versus-price series.

Quote lines arrive as raw text tagged with their file; a companies table maps
each company to its quote file. Ratings and closes are each aggregated per
period *before* they are joined, so the join only ever sees one rating row
per company and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingtide.functions.dates import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    check_timeframe,
    epoch_to_date,
    parse_quote_date,
    period_key,
    utc_date,
)
from ratingtide.functions.matching import names_company
from ratingtide.functions.numbers import parse_decimal_text, parse_volume, pct_change
from ratingtide.operators.reviews import in_window, listings_per_asin, mean_rating, pair_totals
from ratingtide.schemas import QUOTES

PRICE_COLUMNS = ("close", "open", "high", "low")


def resolve_quote_files(companies: DataFrame, names: Sequence[str]) -> list[tuple[str, str | None]]:
    """``(company, quote_file)`` for each requested company, in request order.

    Only the requested rows reach the driver (company is unique, so at most
    ``len(names)`` rows). An unknown company raises ``ValueError``.
    """
    names = list(dict.fromkeys(names))
    rows = companies.filter(F.col("company").isin(names)).select("company", "quote_file").collect()
    found = {r["company"]: r["quote_file"] for r in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"unknown company: {', '.join(missing)}")
    return [(n, found[n]) for n in names]


def parse_quote_lines(raw: DataFrame) -> DataFrame:
    """Typed quote lines; lines whose date is not ``yyyy/MM/dd`` are dropped.

    Keeps ``quote_file`` and any other leading columns of ``raw`` except the
    text fields it replaces.
    """
    keep = [c for c in raw.columns if c not in ("date", "volume", *PRICE_COLUMNS)]
    parsed = raw.select(
        *keep,
        parse_quote_date("date").alias("date"),
        parse_decimal_text("close").alias("close"),
        parse_volume("volume").alias("volume"),
        parse_decimal_text("open").alias("open"),
        parse_decimal_text("high").alias("high"),
        parse_decimal_text("low").alias("low"),
    )
    return parsed.filter(F.col("date").isNotNull())


def tag_companies(spark: SparkSession, raw: DataFrame, files: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Raw quote lines of the given companies' files, with a ``company`` column.

    The mapping has one row per requested company, so broadcasting it is
    bounded by the request. A file shared by two companies feeds both.
    """
    pairs = [(c, f) for c, f in files if f is not None]
    if not pairs:
        return raw.filter(F.lit(False)).withColumn("company", F.lit(None).cast("string"))
    mapping = spark.createDataFrame(pairs, "company string, quote_file string")
    wanted = raw.filter(F.col("quote_file").isin([f for _, f in pairs]))
    return wanted.join(F.broadcast(mapping), "quote_file")


def load_quotes(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Every parsable line of every company's quote file, typed.

    Lines of files that no company names are dropped. The companies table is
    a dimension; adaptive execution broadcasts it when its size allows.
    """
    mapping = companies.filter(F.col("quote_file").isNotNull()).select("company", "quote_file")
    tagged = raw.join(mapping, "quote_file")
    return parse_quote_lines(tagged).select(*QUOTES.names)


def company_quotes(
    spark: SparkSession, raw: DataFrame, companies: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Typed quote lines of the named companies: the ``QUOTES`` columns."""
    files = resolve_quote_files(companies, names)
    return parse_quote_lines(tag_companies(spark, raw, files)).select(*QUOTES.names)


def select_stock(quotes: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> DataFrame:
    """Quote lines dated between the UTC dates of ``begin`` and ``end``, inclusive."""
    return quotes.filter(F.col("date").between(F.lit(utc_date(begin)), F.lit(utc_date(end))))


def stock_history(quotes: DataFrame, begin: int = DEFAULT_BEGIN, end: int = DEFAULT_END) -> DataFrame:
    """``date, volume, high, low, open, close`` in the window, in date order."""
    return select_stock(quotes, begin, end).select(
        "date", "volume", "high", "low", "open", "close"
    ).orderBy("date")


def close_by_period(quotes: DataFrame, timeframe: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean non-null close per period (and per ``keys``): ``date, close``."""
    check_timeframe(timeframe)
    return quotes.groupBy(*keys, period_key("date", timeframe).alias("date")).agg(
        F.avg("close").alias("close")
    )


def avg_close(quotes: DataFrame, timeframe: str = "week") -> DataFrame:
    """Mean close per period; for ``day`` every line is returned as it is."""
    check_timeframe(timeframe)
    if timeframe == "day":
        return quotes.select("date", "close")
    return close_by_period(quotes, timeframe)


def titles_naming(products: DataFrame, companies: DataFrame) -> DataFrame:
    """``asin, company, title, price`` for every company that a title names, also inside a longer word.

    Names may begin anywhere, so each title is cut into stretches as long as the
    names are, and these meet the names by equality.
    """
    names = companies.select("company", F.lower("company").alias("name")).filter("name <> ''")
    lengths = [row[0] for row in names.select(F.length("name")).distinct().collect()]
    title = F.lower("title")

    def stretches(n: int) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.length(title) - n + 1, F.lit(1)))
        return F.transform(begins, lambda i: F.substring(title, i, F.lit(n)))

    every = F.array_distinct(F.concat(F.array().cast("array<string>"), *map(stretches, lengths)))
    cut = products.filter(F.col("title").isNotNull()).select("asin", "title", "price", F.explode(every).alias("name"))
    return cut.join(names, "name").select("asin", "company", "title", "price")


# Up to so many names, looking for each in a title costs less than splitting the title.
FEW_NAMES = 50


def company_matches(spark: SparkSession, products: DataFrame, names: Sequence[str], floor: float = 50.0) -> DataFrame:
    """``asin, company, listings`` for every product row naming a requested company.

    A few names are looked for while titles are read, without a join. More of
    them meet the titles by equality, as in ``all_company_matches``. A title
    naming two companies counts for both.
    """
    names = list(dict.fromkeys(names))
    if len(names) > FEW_NAMES:
        return all_company_matches(products, spark.createDataFrame([(n,) for n in names], "company string"), floor)
    named = [F.when(names_company("title", n, "word"), F.lit(n)) for n in names]
    found = F.explode(F.array_compact(F.array(*named).cast("array<string>"))).alias("company")
    return listings_per_asin(products.filter(F.col("price") > F.lit(float(floor))).select("asin", found), ["company"])


def company_ratings(
    reviews: DataFrame,
    listings: DataFrame,
    timeframe: str = "day",
    begin: int = DEFAULT_BEGIN,
    end: int = DEFAULT_END,
    broadcast: bool | None = None,
) -> DataFrame:
    """``company, date, pairs, avgRating`` per company and period, one review scan."""
    key = period_key(epoch_to_date("unixReviewTime"), timeframe).alias("date")
    totals = pair_totals(
        in_window(reviews, begin, end), listings, [key], listing_keys=["company"], broadcast=broadcast
    )
    return totals.select("company", "date", "pairs", mean_rating(totals).alias("avgRating"))


def rating_vs_close(
    ratings: DataFrame, quotes: DataFrame, timeframe: str = "day", keys: Sequence[str] = ()
) -> DataFrame:
    """Join per-period ratings to closes on period (and ``keys``).

    For ``day`` every quote line is kept, so a repeated line repeats its row
    and days without quotes are absent; other timeframes join mean closes.
    """
    check_timeframe(timeframe)
    if timeframe == "day":
        closes = quotes.select(*keys, "date", "close")
    else:
        closes = close_by_period(quotes, timeframe, keys)
    return ratings.select(*keys, "date", "avgRating").join(closes, [*keys, "date"]).select(
        *keys, "date", "avgRating", "close"
    )


def pct_change_series(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day-to-day percent change of rating and close along each series.

    A date with several rows keeps the smallest close (nulls last). Each row
    but the last of its series gets ``rating_change`` and ``close_change``
    toward the following row; a zero or null base, or a null next value,
    gives null. The window is partitioned by the series keys, and a series
    holds one row per date of its window.
    """
    per_date = series.groupBy(*keys, "date").agg(
        F.max("avgRating").alias("avgRating"), F.min("close").alias("close")
    )
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    nxt = per_date.select(
        *keys,
        "date",
        "avgRating",
        "close",
        F.lead("date").over(w).alias("next_date"),
        F.lead("avgRating").over(w).alias("next_rating"),
        F.lead("close").over(w).alias("next_close"),
    )
    return nxt.filter(F.col("next_date").isNotNull()).select(
        *keys,
        "date",
        "avgRating",
        "close",
        pct_change("avgRating", "next_rating").alias("rating_change"),
        pct_change("close", "next_close").alias("close_change"),
    )


def volatility_by_company(series: DataFrame, names: Sequence[str], spark: SparkSession) -> DataFrame:
    """How much each company's daily rating and close move: one row per requested company.

    From the daily series (one row per date after keeping the smallest
    close): ``n_days``, ``rating_stddev`` (sample standard deviation of the
    daily mean rating) and ``close_change_stddev`` (sample standard deviation
    of the day-to-day percent change of the close). Null when fewer than two
    values exist.
    """
    per_date = series.groupBy("company", "date").agg(
        F.max("avgRating").alias("avgRating"), F.min("close").alias("close")
    )
    w = Window.partitionBy("company").orderBy("date")
    # The last date has no following close; its change is null and the
    # standard deviation skips it, so one pass yields both statistics.
    moves = per_date.select(
        "company", "avgRating", pct_change("close", F.lead("close").over(w)).alias("close_change")
    )
    stats = moves.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.stddev_samp("avgRating").alias("rating_stddev"),
        F.stddev_samp("close_change").alias("close_change_stddev"),
    )
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "company string")
    out = F.broadcast(wanted).join(stats, "company", "left")
    return out.select(
        "company",
        F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "rating_stddev",
        "close_change_stddev",
    )


def wide_by_company(series: DataFrame, names: Sequence[str], timeframe: str = "day") -> DataFrame:
    """One row per period with ``rating_<company>`` and ``close_<company>`` per company.

    Values are means over the company's series rows in the period; periods
    where any company lacks a value are dropped. The pivot is given the
    company list, so no extra job discovers it.
    """
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}.get(timeframe)
    if fmt is None:
        raise ValueError("timeframe must be 'day' or 'month'")
    names = list(dict.fromkeys(names))
    pivoted = (
        series.groupBy(F.date_format("date", fmt).alias("date"))
        .pivot("company", names)
        .agg(F.avg("avgRating").alias("rating"), F.avg("close").alias("close"))
    )
    cols = [F.col("date")]
    for n in names:
        cols.append(F.col(f"`{n}_rating`").alias(f"rating_{n}"))
        cols.append(F.col(f"`{n}_close`").alias(f"close_{n}"))
    return pivoted.select(*cols).dropna()


def correlation_by_company(series: DataFrame, names: Sequence[str], spark: SparkSession) -> DataFrame:
    """Pearson correlation of rating and close per company over its series rows.

    Rows with a null side are left out. Null when fewer than two rows remain
    or either side is constant. Every requested company gets a row.
    """
    usable = series.filter(F.col("avgRating").isNotNull() & F.col("close").isNotNull())
    stats = usable.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("avgRating", "close").alias("both"),
        F.var_pop("avgRating").alias("va"),
        F.var_pop("close").alias("vc"),
    )
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "company string")
    out = F.broadcast(wanted).join(stats, "company", "left")
    ok = (F.col("n_days") >= 2) & (F.col("va") > 0) & (F.col("vc") > 0)
    return out.select(
        "company",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        F.when(ok, F.try_divide(F.col("both"), F.sqrt(F.col("va") * F.col("vc")))).alias("correlation"),
    )


def quote_coverage(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: quote lines, unparsable lines, trading days, date range, repeats.

    Statistics are computed once per quote file, then attached to every
    company naming that file; a company without a file gets zero counts.
    """
    parsed = raw.withColumn("parsed", parse_quote_date("date"))
    per_file = parsed.groupBy("quote_file").agg(
        F.count(F.lit(1)).alias("quote_lines"),
        F.count_if(F.col("parsed").isNull()).alias("bad_lines"),
        F.count_distinct("parsed").alias("trading_days"),
        F.min("parsed").alias("first_date"),
        F.max("parsed").alias("last_date"),
    )
    distinct_lines = (
        raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("quote_file")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    stats = per_file.join(distinct_lines, "quote_file")
    out = companies.select("company", "quote_file").join(stats, "quote_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "company",
        F.coalesce("quote_lines", zero).alias("quote_lines"),
        F.coalesce("bad_lines", zero).alias("bad_lines"),
        F.coalesce("trading_days", zero).alias("trading_days"),
        "first_date",
        "last_date",
        F.coalesce(F.col("quote_lines") - F.col("distinct_lines"), zero).alias("repeated_lines"),
    )


def title_spans(products: DataFrame, max_words: int) -> DataFrame:
    """``asin, span``: each distinct run of 1 to ``max_words`` space-separated
    pieces of a product row's lower-cased title, excluding its first and last
    piece, once per product row.

    A name ``c`` (no leading or trailing space) sits in a title with a space on
    each side exactly when it equals such a span, so matching becomes an
    equality join instead of comparing every title with every name.
    """
    pieces = F.split(F.lower(F.col("title")), " ")
    n = F.size(pieces)
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - F.lit(2), F.lit(1))),
            lambda start: F.transform(
                F.sequence(F.lit(1), F.lit(int(max_words))),
                lambda width: F.when(
                    start + width <= n - F.lit(1),
                    F.array_join(F.slice(pieces, start + 1, width), " "),
                ),
            ),
        )
    )
    distinct_spans = F.array_distinct(F.filter(spans, lambda s: s.isNotNull()))
    return products.select("asin", F.explode(distinct_spans).alias("span"))


def all_company_matches(products: DataFrame, companies: DataFrame, floor: float = 50.0) -> DataFrame:
    """``asin, company, listings`` for every product row naming any listed company.

    Word match (a space on each side), price above ``floor``. The companies
    table is joined by equality on title spans, so neither side is collected
    or compared pairwise; only the longest name's word count reaches the driver.
    """
    names = companies.select("company", F.lower(F.col("company")).alias("span")).filter(
        F.col("company").isNotNull() & (F.length("span") > 0)
    )
    longest = names.agg(F.max(F.size(F.split("span", " ")))).first()[0]
    if longest is None:
        return products.filter(F.lit(False)).select("asin", F.lit(None).cast("string").alias("company"),
                                                    F.lit(0).cast("bigint").alias("listings"))
    candidates = products.filter(F.col("price") > F.lit(float(floor))).filter(F.col("title").isNotNull())
    matched = title_spans(candidates, int(longest)).join(names, "span")
    return listings_per_asin(matched.select("asin", "company"), ["company"])
