"""Load jobs: read raw inputs with declared schemas and store them once as typed tables.

Later jobs read the typed tables instead of re-parsing raw text. Each load
takes the source location, by default the table in the data folder, its format
and an output folder; without an output folder it writes to a fresh folder
under the shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingtide.functions.dates import epoch_to_date
from ratingtide.operators import curate, faults
from ratingtide.operators.market import load_quotes as parse_company_quotes
from ratingtide.operators.market import parse_quote_lines
from ratingtide.schemas import NUMBER_BATCHES, PRODUCTS, QUOTES, REVIEWS, TABLES, TWEETS
from ratingtide.session import new_run_dir
from ratingtide.sources import raw
from ratingtide.sources.sinks import write_json_lines, write_table
from ratingtide.sources.tables import read_table, table_path


def _out(spark: SparkSession, job: str, output: str | None) -> str:
    return output or new_run_dir(spark, job)


# What each load reads besides Parquet, by format name.
RAW_FORMATS = {
    "products": {"json": lambda spark, path: raw.read_json_lines(spark, path, PRODUCTS)},
    "reviews": {"json": lambda spark, path: raw.read_json_lines(spark, path, REVIEWS)},
    "tweets": {"json": lambda spark, path: raw.read_json_lines(spark, path, TWEETS)},
    "quotes": {"csv": raw.read_quote_csv},
    "book_pages": {
        "pairs": lambda spark, path: raw.read_page_pairs(spark, path).withColumnRenamed("doc_id", "title"),
        "texts": lambda spark, path: raw.read_whole_texts(spark, path).withColumnRenamed("doc_id", "title"),
    },
    "number_batches": {"pairs": raw.read_number_pairs},
}


def read_source(spark: SparkSession, base_dir: str, name: str, source: str | None, fmt: str) -> DataFrame:
    """The rows of one input from ``source`` in one of its formats: ``parquet`` or one of ``RAW_FORMATS``."""
    path = source or table_path(base_dir, name)
    if fmt == "parquet":
        return spark.read.schema(TABLES[name]).parquet(path)
    if fmt not in RAW_FORMATS[name]:
        raise ValueError(f"{name} come as parquet, {', '.join(RAW_FORMATS[name])}, not {fmt!r}")
    return RAW_FORMATS[name][fmt](spark, path)


LOAD_PRODUCTS_SQL = "SELECT asin, title, price, imUrl, related, salesRank, categories FROM products"


def load_products(
    spark: SparkSession, base_dir: str, output: str | None = None, source: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Store the catalogue as a typed product table, every row and value as given.

    Rows are clustered by asin, so a lookup by asin reads few files.
    """
    out = _out(spark, "products", output)
    write_table(read_source(spark, base_dir, "products", source, fmt).repartitionByRange("asin"), out)
    return spark.read.schema(PRODUCTS).parquet(out)


LOAD_REVIEWS_SQL = """
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
       DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS date
FROM reviews
"""


def load_reviews(
    spark: SparkSession, base_dir: str, output: str | None = None, source: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Store the reviews as a typed table with their UTC review ``date``.

    Rows are range-partitioned by review time, so each file covers a span of
    time and a time-window filter skips the files (and row groups) outside
    it by their min/max statistics. All reviews of a day share one time:
    product and reviewer split a busy day.
    """
    out = _out(spark, "reviews", output)
    reviews = read_source(spark, base_dir, "reviews", source, fmt)
    typed = reviews.withColumn("date", epoch_to_date("unixReviewTime")).repartitionByRange(
        "unixReviewTime", "asin", "reviewerID"
    )
    write_table(typed, out)
    return spark.read.parquet(out).select(*REVIEWS.names, "date")


LOAD_QUOTES_SQL = """
SELECT * FROM (
  SELECT c.company, CAST(try_strptime(q.date, '%Y/%m/%d') AS DATE) AS date,
         TRY_CAST(q.close AS DOUBLE) AS close,
         CAST(trunc(TRY_CAST(replace(q.volume, ',', '') AS DECIMAL(38,18))) AS BIGINT) AS volume,
         TRY_CAST(q.open AS DOUBLE) AS open, TRY_CAST(q.high AS DOUBLE) AS high, TRY_CAST(q.low AS DOUBLE) AS low
  FROM quotes q JOIN companies c ON q.quote_file = c.quote_file)
WHERE date IS NOT NULL
"""


def load_quotes(
    spark: SparkSession, base_dir: str, output: str | None = None, source: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Parse every company's quote lines into typed quotes, one folder per company.

    Lines whose date does not parse (intraday lines) and lines of files that
    no company names are dropped.
    """
    out = _out(spark, "quotes", output)
    quotes = parse_company_quotes(read_source(spark, base_dir, "quotes", source, fmt), read_table(spark, base_dir, "companies"))
    # Each task writes a contiguous run of companies and dates: few files per folder.
    write_table(quotes.repartitionByRange("company", "date"), out, partition_by=["company"])
    return spark.read.schema(QUOTES).parquet(out).select(*QUOTES.names)


LOAD_BOOK_PAGES_SQL = "SELECT title AS doc_id, text FROM book_pages"


def load_book_pages(
    spark: SparkSession, base_dir: str, output: str | None = None, source: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Store the book pages as the corpus ``doc_id, text``, exactly as given."""
    out = _out(spark, "book_pages", output)
    pages = read_source(spark, base_dir, "book_pages", source, fmt)
    write_table(pages.select(F.col("title").alias("doc_id"), "text"), out)
    return spark.read.parquet(out).select("doc_id", "text")


LOAD_NUMBER_BATCHES_SQL = 'SELECT batch_id, "values" FROM number_batches'


def load_number_batches(
    spark: SparkSession, base_dir: str, output: str | None = None, source: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Store the integer batches as ``batch_id, values`` with all 64 bits kept."""
    out = _out(spark, "number_batches", output)
    batches = read_source(spark, base_dir, "number_batches", source, fmt)
    write_table(batches, out)
    return spark.read.schema(NUMBER_BATCHES).parquet(out)


DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM reviews
"""


def dedupe_reviews(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Merge the reviews into a curated table without repeated deliveries.

    The review table is merged as one batch into the curated table at
    ``output`` (a fresh folder by default); merging it again would add
    nothing. Returns the curated rows.
    """
    out = _out(spark, "curated_reviews", output)
    curate.merge_batch(spark, read_table(spark, base_dir, "reviews"), out)
    return curate.read_curated(spark, out)


# What ``load_raw_files`` can load: the input each source holds, and the column whose characters are counted.
RAW_SOURCES = {
    "products": ("products", "title"),
    "reviews": ("reviews", "reviewText"),
    "tweets": ("tweets", "text"),
    "quotes": ("quotes", None),
    "book_pages": ("book_pages", "text"),
    "number_batches": ("number_batches", None),
    "books": ("book_pages", "text"),
}


def _records(spark: SparkSession, path: str, fmt: str, rows: DataFrame) -> int:
    """Records as the raw files hold them: lines, or files where a file is one text."""
    if fmt == "texts":
        return raw.count_text_files(spark, path)
    return (spark.read.text(path) if fmt in ("json", "pairs") else rows).count()


def load_raw_files(
    spark: SparkSession, base_dir: str, sources: dict[str, tuple[str, str]], output: str | None = None
) -> DataFrame:
    """Load raw files into one typed table each and compare every table with its files.

    ``sources`` gives each source of ``RAW_SOURCES`` its location and format;
    the companies are the table in ``base_dir``.
    Quote lines without a readable date, or of a file that no company names, go
    to ``rejected_quotes`` with their file name. Returns one row per source,
    also written to ``report``: ``source, records, loaded, rejected, characters``.
    """
    out = _out(spark, "raw_files", output)
    report = []
    if unknown := sources.keys() - RAW_SOURCES.keys():
        raise ValueError(f"unknown sources {', '.join(sorted(unknown))}; there are {', '.join(RAW_SOURCES)}")
    for source, (path, fmt) in sources.items():
        name, counted = RAW_SOURCES[source]
        rows = read_source(spark, base_dir, name, path, fmt)
        records = _records(spark, path, fmt, rows)
        rejected = 0
        if name == "quotes":
            rows, bad = faults.split_quotes(rows, read_table(spark, base_dir, "companies"))
            write_table(bad, f"{out}/rejected_quotes")
            rejected = spark.read.schema(bad.schema).parquet(f"{out}/rejected_quotes").count()
            rows = parse_quote_lines(rows)
        write_table(rows, f"{out}/{source}")
        characters = F.coalesce(F.sum(F.length(counted)), F.lit(0)) if counted else F.lit(None)
        loaded = spark.read.schema(rows.schema).parquet(f"{out}/{source}").agg(F.count(F.lit(1)), characters).first()
        report.append((source, records, loaded[0], rejected, loaded[1]))
    found = spark.createDataFrame(report, "source string, records bigint, loaded bigint, rejected bigint, characters bigint")
    write_json_lines(found, f"{out}/report")
    return found


INPUT_FAULTS_REPORT_SQL = """
WITH links AS (SELECT unnest(related.also_bought) AS asin FROM products)
SELECT 'repeated_products' AS fault, count(*) AS checked, count(*) - count(DISTINCT asin) AS faulty FROM products
UNION ALL SELECT 'price_conflicts', count(*), count(*) FILTER (WHERE n > 1)
  FROM (SELECT asin, count(DISTINCT price) AS n FROM products GROUP BY asin)
UNION ALL SELECT 'reviews_without_product', count(*), count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM products)) FROM reviews
UNION ALL SELECT 'repeated_reviews', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) FROM reviews
UNION ALL SELECT 'review_date_mismatch', count(*), count(*) FILTER (WHERE CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE)
    IS DISTINCT FROM DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) FROM reviews
UNION ALL SELECT 'links_without_product', count(asin), count(*) FILTER (WHERE asin NOT IN (SELECT asin FROM products)) FROM links
UNION ALL SELECT 'quotes_without_company', count(*), count(*) FILTER (WHERE NOT EXISTS
    (SELECT 1 FROM companies c WHERE c.quote_file = q.quote_file)) FROM quotes q
UNION ALL SELECT 'companies_without_quotes', count(*), count(*) FILTER (WHERE NOT EXISTS
    (SELECT 1 FROM quotes q WHERE c.quote_file = q.quote_file)) FROM companies c
UNION ALL SELECT 'repeated_tweets', count(*), count(*) - count(DISTINCT id) FROM tweets
"""


def input_faults_report(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Count the input faults that make company jobs lose rows or count them twice: ``fault, checked, faulty``.

    Reviews without a product and reviews whose two dates differ are written to
    ``output`` with the name of their fault.
    """
    products, reviews, quotes, companies, tweets = (
        read_table(spark, base_dir, t) for t in ("products", "reviews", "quotes", "companies", "tweets")
    )
    out = _out(spark, "faulty_reviews", output)
    found = faults.faulty_reviews(reviews, products)
    write_table(found, out, partition_by=["fault"])
    apart = spark.read.schema(found.schema).parquet(out)
    counts = [
        faults.repeated(products, "repeated_products", ["asin"]),
        faults.price_conflicts(products),
        *(faults.share_of(reviews, apart, fault) for fault in faults.REVIEW_FAULTS),
        faults.repeated(reviews, "repeated_reviews", reviews.columns),
        faults.unmatched(faults.links(products), products, "links_without_product", "asin"),
        faults.unmatched(quotes, companies, "quotes_without_company", "quote_file"),
        faults.unmatched(companies, quotes, "companies_without_quotes", "quote_file"),
        faults.repeated(tweets, "repeated_tweets", ["id"]),
    ]
    return reduce(DataFrame.unionByName, counts)
