"""Batch jobs over a catalog folder.

Each job takes the session and a catalog root holding the tables
``session_lake``, ``hit_messages``, ``hit_csv_rows`` and ``country_remap``
(see ``hitlake.sources.catalog``), runs one plan over the whole tables, and
returns the result as a DataFrame. Jobs that write (a quarantine folder, a
published topic) do so under the session's checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import cleaning, messages, relational
from hitlake.plans import audit, ingest, products, reports, spelling, visitor_days, visits
from hitlake.plans.exports import topic_rows
from hitlake.schema import FIELD_NAMES, LAKE_COLUMNS, STRING_FIELDS
from hitlake.sources.catalog import read_table, run_dir, spread, table_path
from hitlake.sources.lake import read_lake
from hitlake.sources.topic import publish_messages

CSV_KEYS = ("export_file", "record_no")
MESSAGE_KEYS = ("partition", "offset")


def lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake table's 33 columns."""
    return read_table(spark, root, "session_lake").select(*LAKE_COLUMNS)


def topic(spark: SparkSession, root: str) -> DataFrame:
    """The recorded topic, spread over the cores when its scan is narrow."""
    # Decoding costs far more than reading, so a narrow scan is spread first.
    return spread(read_table(spark, root, "hit_messages"))


def csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV export records: file, record number and the 32 cells as text."""
    return read_table(spark, root, "hit_csv_rows").select(*CSV_KEYS, *FIELD_NAMES)


def country_remap(spark: SparkSession, root: str) -> DataFrame:
    """Corrections for raw country spellings."""
    return read_table(spark, root, "country_remap")


def visitors_for_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of the 1, 7 and 28 days that end on each day with a hit."""
    return visitor_days.visitors_by_trailing_days(lake(spark, root), run_dir(spark, "visitor-store"))


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One entry per product code, whatever names it goes by."""
    return products.product_catalogue(lake(spark, root))


def ordered_shopping_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visits that took each shopping step after all earlier ones."""
    return visits.ordered_shopping_funnel(lake(spark, root))


def time_on_site_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and very long times on site per channel, for each day and for all days."""
    store = run_dir(spark, "time-on-site")
    visits.store_time_on_site(lake(spark, root), store)
    return visits.time_on_site_quantiles(spark, store)


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the visitors first seen in each week came back in every later week."""
    return visits.visitor_retention(lake(spark, root))


def unexpected_message_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the topic's messages that are no hit field, with the type of their values and the number of messages."""
    return audit.unexpected_keys(topic(spark, root))


def suggest_country_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Likely right spellings of rare countries in the exports, beside the known corrections."""
    return spelling.suggest_corrections(csv_rows(spark, root), country_remap(spark, root))


# Reports over the lake.

def report_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """All hits and distinct visitors of the lake, in one row."""
    return reports.traffic_totals(lake(spark, root))


def report_visitors_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per channel grouping, by name descending."""
    return reports.visitors_by_channel(lake(spark, root))


def report_top_products_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by page views, top five ranks with ties."""
    return reports.top_products_by_views(lake(spark, root))


def report_top_products_by_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The five products seen by the most distinct visitors."""
    return reports.top_products_by_visitors(lake(spark, root))


def read_lake_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every lake row as it stands, repeats included."""
    return read_lake(spark, table_path(root, "session_lake")).select(*LAKE_COLUMNS)


def project_report_columns(spark: SparkSession, root: str) -> DataFrame:
    """The four columns the headline reports read."""
    return reports.report_columns(lake(spark, root))


def page_hits(spark: SparkSession, root: str) -> DataFrame:
    """The lake's page hits, all columns."""
    return relational.page_hits(lake(spark, root))


def count_hits_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Hits per channel grouping and hit type."""
    return reports.hits_by_group(lake(spark, root))


def count_unique_visitors_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per country."""
    return reports.unique_visitors_by_country(lake(spark, root))


def distinct_visitor_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (visitor, product) pairs among page hits."""
    return reports.distinct_visitor_products(lake(spark, root))


def top_countries_by_hits(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by hits, top ten ranks with ties."""
    return reports.top_countries_by_hits(lake(spark, root))


def hits_by_channel_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Hits per channel grouping, busiest first."""
    return reports.hits_by_channel(lake(spark, root))


def top_cities_by_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the most distinct visitors."""
    return reports.top_cities_by_visitors(lake(spark, root))


def unique_visitors_by_channel_and_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per channel grouping and country."""
    return reports.unique_visitors_by_channel_and_country(lake(spark, root))


def page_views_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Page views of every product."""
    return reports.page_views_by_product(lake(spark, root))


def unique_viewers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewing visitors of every product."""
    return reports.unique_viewers_by_product(lake(spark, root))


def top_categories_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Product categories ranked by page views, top five ranks with ties."""
    return reports.top_categories_by_views(lake(spark, root))


def top_pages_by_hits(spark: SparkSession, root: str) -> DataFrame:
    """The five first-level page paths with the most hits."""
    return reports.top_pages_by_hits(lake(spark, root))


def unique_transactions_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transactions per channel grouping."""
    return reports.unique_transactions_by_channel(lake(spark, root))


def visitors_per_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors who viewed each product category."""
    return reports.visitors_per_product_category(lake(spark, root))


def hits_per_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Hits per visitor, to see which visitors dominate traffic."""
    return reports.hits_per_visitor(lake(spark, root))


def visits_per_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits and hits per visitor."""
    return reports.visits_per_visitor(lake(spark, root))


def dedup_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    """The lake with exact repeats collapsed."""
    return reports.distinct_rows(lake(spark, root))


def lake_repeat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of the lake."""
    return reports.repeat_counts(lake(spark, root))


def first_hit_per_visit(spark: SparkSession, root: str) -> DataFrame:
    """The entry hit of every visit."""
    return reports.first_hit_per_visit(lake(spark, root))


def fill_null_strings(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows with NULL text replaced by ''."""
    return cleaning.fill_null_strings(lake(spark, root))


FILL_NULL_STRINGS_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, '') AS {c}" if c in STRING_FIELDS else c for c in LAKE_COLUMNS) + " FROM session_lake"


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct visitors per UTC day."""
    return reports.daily_traffic(lake(spark, root))


def ecommerce_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct visits per e-commerce action type."""
    return reports.ecommerce_funnel(lake(spark, root))


def approx_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """All hits exactly, distinct visitors estimated."""
    return reports.traffic_totals_approx(lake(spark, root))


def approx_visitors_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per channel grouping."""
    return reports.visitors_by_channel_approx(lake(spark, root))


def approx_unique_viewers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct viewing visitors of every product."""
    return reports.unique_viewers_by_product_approx(lake(spark, root))


def approx_top_products_by_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the most estimated distinct visitors."""
    return reports.top_products_by_visitors_approx(lake(spark, root))


# Operators over CSV export records.

def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each export record as the JSON payload the producer sends."""
    return messages.encode_messages(csv_rows(spark, root), FIELD_NAMES, keep=CSV_KEYS)


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Export records with empty cells turned into NULL."""
    return cleaning.blank_to_null(csv_rows(spark, root), FIELD_NAMES)


BLANK_TO_NULL_SQL = "SELECT export_file, record_no, " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in FIELD_NAMES) + " FROM hit_csv_rows"


def drop_placeholder_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export records that carry something besides blanks and None."""
    return cleaning.drop_placeholder_rows(csv_rows(spark, root), columns=FIELD_NAMES)


DROP_PLACEHOLDER_ROWS_SQL = ("SELECT export_file, record_no, " + ", ".join(FIELD_NAMES)
                             + " FROM hit_csv_rows WHERE "
                             + " OR ".join(f"coalesce({c}, '') NOT IN ('', 'None')" for c in FIELD_NAMES))


def remap_country(spark: SparkSession, root: str) -> DataFrame:
    """The country of each export record, corrected in one pass."""
    rows = csv_rows(spark, root).select(*CSV_KEYS, "country")
    return cleaning.remap_values(rows, "country", country_remap(spark, root))


REMAP_COUNTRY_SQL = """
SELECT r.export_file, r.record_no, CASE WHEN m.from_country IS NOT NULL THEN m.to_country ELSE r.country END AS country
FROM hit_csv_rows r LEFT JOIN country_remap m ON r.country = m.from_country
"""


def add_minutes_on_site(spark: SparkSession, root: str) -> DataFrame:
    """Time on site of each export record, typed, and in minutes."""
    rows = messages.conform_types(csv_rows(spark, root).select(*CSV_KEYS, "timeOnSite"))
    return cleaning.with_minutes(rows)


# timeOnSite typed as a double: the text without surrounding white space, if it
# is a decimal number or NaN/Infinity; then divided by 60.
_SECONDS = "trim(timeOnSite, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_SECONDS_DOUBLE = (f"CASE WHEN regexp_full_match({_SECONDS}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
                   f" THEN CAST({_SECONDS} AS DOUBLE)"
                   f" WHEN regexp_full_match(lower({_SECONDS}), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)"
                   f" WHEN regexp_full_match(lower({_SECONDS}), '[+]?infinity') THEN CAST('Infinity' AS DOUBLE)"
                   f" WHEN lower({_SECONDS}) = '-infinity' THEN CAST('-Infinity' AS DOUBLE) END")
ADD_MINUTES_ON_SITE_SQL = (f"SELECT export_file, record_no, {_SECONDS_DOUBLE} AS timeOnSite, "
                           f"{_SECONDS_DOUBLE} / 60 AS timeOnSiteMinute FROM hit_csv_rows")


# Operators and audits over topic messages.

def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each message's 32 fields as text, with a corrupt flag."""
    return messages.decode_messages(topic(spark, root), keep=MESSAGE_KEYS)


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Each message's 32 fields with their declared types."""
    decoded = messages.decode_messages(topic(spark, root), keep=MESSAGE_KEYS)
    return messages.conform_types(decoded.drop(messages.CORRUPT_FLAG))


def clean_messages_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded, typed and cleaned in one batch, with its position."""
    return ingest.ingest(topic(spark, root), country_remap(spark, root), keep=MESSAGE_KEYS)


def ingest_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corrupt, placeholder, written and resent messages of the topic."""
    return audit.ingest_audit(topic(spark, root))


def conform_failures_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per typed field, messages whose value did not fit the type."""
    return audit.conform_failures(topic(spark, root))


def quarantine_corrupt_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the corrupt messages to a quarantine folder of their own and read them back."""
    folder = run_dir(spark, "quarantine")
    audit.corrupt_messages(topic(spark, root)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def publish_rows_as_messages(spark: SparkSession, root: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Send every lake row as a JSON message and return what the topic received.

    With ``fmt="kafka"`` the rows go to the broker named in ``options`` and the
    job returns nothing to read back; any file format records the topic in a
    folder under the checkpoint folder, which is read back.
    """
    payloads = messages.encode_messages(lake(spark, root), LAKE_COLUMNS)
    if fmt == "kafka":
        publish_messages(payloads, "kafka", **options)
        return payloads
    folder = run_dir(spark, "topic")
    publish_messages(topic_rows(payloads), fmt, path=folder, **options)
    return spark.read.format(fmt).load(folder).select(F.col("value").cast("string").alias("value"))


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit of the lake: entry, times, pages, products and transactions."""
    return visits.visit_summary(lake(spark, root))


def products_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product the five others most often viewed in the same visit."""
    return visits.products_viewed_together(lake(spark, root))


def revenue_by_acquisition_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sales credited to the channel of the buyer's first hit."""
    return visits.revenue_by_acquisition_channel(lake(spark, root))
