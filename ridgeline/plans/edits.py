"""Wiki edit events: JSON lines filtered to human edits from one country and
counted per channel.

Lines are parsed with an explicit schema (no inference pass over the data);
a line that is not a JSON object is recognised through the parser's corrupt
record column, never by failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.records import one_json_object
from ridgeline.operators.aggregates import count_by
from ridgeline.operators.graph import walk_scores
from ridgeline.session import configure, read_table, run_dir
from ridgeline.sinks.files import parquet_overwrite

# The event fields and their types, in the order the output lists them.
EDIT_FIELDS = [
    ("added", "bigint"),
    ("channel", "string"),
    ("cityName", "string"),
    ("comment", "string"),
    ("countryIsoCode", "string"),
    ("countryName", "string"),
    ("deleted", "bigint"),
    ("delta", "bigint"),
    ("isAnonymous", "boolean"),
    ("isMinor", "boolean"),
    ("isNew", "boolean"),
    ("isRobot", "boolean"),
    ("isUnpatrolled", "boolean"),
    ("metroCode", "bigint"),
    ("namespace", "string"),
    ("page", "string"),
    ("regionIsoCode", "string"),
    ("regionName", "string"),
    ("time", "string"),
    ("user", "string"),
]

HUMAN_COUNTRY = "United States"


def non_blank(value: Column) -> Column:
    """True when the line holds any non-space character."""
    return F.coalesce(value.rlike(r"\S"), F.lit(False))


def parse_json_lines(lines: DataFrame, fields, value: str = "value") -> DataFrame:
    """Parse JSON lines with a fixed schema; adds ``_valid`` (the line is a JSON object).

    Each line is parsed once, every field read as text (the parser keeps the
    text of numbers and booleans), and the text is then cast to the field's
    type. A value that does not fit its type is null on its own; only a line
    that is not a JSON object is invalid.
    """
    rows = lines.select(one_json_object(F.col(value), [n for n, _ in fields]).alias("_j"))
    valid = F.col("_j").isNotNull()
    typed = [_typed(F.col(f"_j.{n}"), t).alias(n) for n, t in fields]
    return rows.select(*typed, F.coalesce(valid, F.lit(False)).alias("_valid"))


def _typed(text: Column, dtype: str) -> Column:
    """JSON value text as ``dtype``; text that is not a value of that type gives null."""
    if dtype == "string":
        return text
    if dtype == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    return text.try_cast(dtype)


def filter_human_edits(events: DataFrame, country: str = HUMAN_COUNTRY) -> DataFrame:
    """Edits with ``isRobot`` false and the exact country name; a null in either drops the row."""
    return events.where((F.col("isRobot") == F.lit(False)) & (F.col("countryName") == F.lit(country)))


def edit_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed edit events from the non-blank lines, with the ``_valid`` flag."""
    configure(spark)
    lines = read_table(spark, root, "edit_lines")
    return parse_json_lines(lines.where(non_blank(F.col("value"))), EDIT_FIELDS)


def human_edits(spark: SparkSession, root: str) -> DataFrame:
    """Valid edit events kept by the human United States filter."""
    events = edit_events(spark, root)
    return filter_human_edits(events.where("_valid")).drop("_valid")


def edits_human_filter(spark: SparkSession, root: str) -> DataFrame:
    """Human edits from the United States, stored as Parquet (replacing) and read back."""
    path = run_dir(spark, "edits_human_filter") + "/human_edits"
    parquet_overwrite(human_edits(spark, root), path)
    return spark.read.parquet(path)


def edits_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edit events per channel; lines that are not JSON objects count under null."""
    events = edit_events(spark, root)
    channel = F.when(F.col("_valid"), F.col("channel")).alias("channel")
    counts = count_by(events.select(channel), "channel")
    path = run_dir(spark, "edits_channel_counts") + "/channel_counts"
    parquet_overwrite(counts, path)
    return spark.read.parquet(path)


def edits_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Edit events before and after the human filter, in one pass."""
    events = edit_events(spark, root)
    kept = F.col("_valid") & (F.col("isRobot") == F.lit(False)) & (F.col("countryName") == F.lit(HUMAN_COUNTRY))
    return events.agg(
        F.count(F.lit(1)).alias("total_edits"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("human_us_edits"),
    )


TOP_PAGES = 10


def top_pages(events: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """Per channel, the ``n`` pages that most different people edited; ties by page.

    Edits without a channel, page or user are left out, as are those of robots.
    """
    people = events.where(~F.col("isRobot")).select("channel", "page", "user").dropna().distinct()
    editors = people.groupBy("channel", "page").agg(F.count(F.lit(1)).alias("editors"))
    rank = F.row_number().over(Window.partitionBy("channel").orderBy(F.desc("editors"), "page"))
    return editors.withColumn("rank", rank).where(F.col("rank") <= n).select("channel", "rank", "page", "editors")


def edits_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages of each channel that most different people edited."""
    return top_pages(edit_events(spark, root).where("_valid"))


def related_pages(events: DataFrame, country: str = HUMAN_COUNTRY) -> DataFrame:
    """All pages by how closely shared editors tie them to the pages edited from ``country``.

    The score is the chance that a walk from page to editor to page, begun at one
    of those pages, ends there. Robots' edits don't count. Without such a page there are no rows.
    """
    page = ["channel", "page"]
    edits = events.where(~F.col("isRobot")).dropna(subset=[*page, "user"])
    path = run_dir(events.sparkSession, "related_pages")
    here = F.coalesce(F.col("countryName") == country, F.lit(False))
    edits.groupBy(*page, "user").agg(F.max(here).alias("_start")).write.parquet(path + "/editors")
    editors = events.sparkSession.read.parquet(path + "/editors")
    editors.groupBy(*page).agg(F.max("_start").alias("_start")).withColumn("a", F.monotonically_increasing_id()).write.parquet(path + "/pages")
    pages = events.sparkSession.read.parquet(path + "/pages")
    links = editors.join(pages, page).select("a", F.col("user").alias("b"))
    starts = pages.where("_start").select("a")
    if starts.isEmpty():
        pages = pages.where("false")
    scores = walk_scores(links, starts)
    return pages.join(scores, "a", "left").select(*page, F.coalesce("score", F.lit(0.0)).alias("score"))


def edits_related_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked by the editors that they share with pages edited from the United States."""
    return related_pages(edit_events(spark, root).where("_valid"))


def _field_sql(name: str, dtype: str) -> str:
    """DuckDB expression reading one JSON field with its type (null when it does not fit)."""
    if dtype == "string":
        value = f"json_extract_string(value, '$.{name}')"
    else:
        value = f"TRY_CAST(json_extract(value, '$.{name}') AS {dtype.upper()})"
    return f'CASE WHEN ok THEN {value} END AS "{name}"'


_EDITS_CTE = (
    "WITH l0 AS (SELECT value, "
    "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok "
    "FROM edit_lines WHERE regexp_matches(value, '\\S')), "
    "l AS (SELECT ok, CASE WHEN ok THEN value ELSE '{}' END AS value FROM l0), "
    "e AS (SELECT ok, " + ", ".join(_field_sql(n, t) for n, t in EDIT_FIELDS) + " FROM l) "
)

EDITS_HUMAN_FILTER_SQL = (
    _EDITS_CTE + "SELECT * EXCLUDE (ok) FROM e WHERE ok AND \"isRobot\" = false AND \"countryName\" = 'United States'"
)
EDITS_CHANNEL_COUNTS_SQL = _EDITS_CTE + "SELECT channel, count(*) AS count FROM e GROUP BY 1"
EDITS_ROW_COUNTS_SQL = (
    _EDITS_CTE + "SELECT count(*) AS total_edits, count(*) FILTER (WHERE ok AND \"isRobot\" = false "
    "AND \"countryName\" = 'United States') AS human_us_edits FROM e"
)
EDITS_TOP_PAGES_SQL = (
    _EDITS_CTE + ", c AS (SELECT channel, page, count(DISTINCT \"user\") AS editors FROM e "
    "WHERE ok AND \"isRobot\" = false AND channel IS NOT NULL AND page IS NOT NULL AND \"user\" IS NOT NULL GROUP BY 1, 2) "
    "SELECT channel, CAST(row_number() OVER w AS INTEGER) AS rank, page, editors FROM c "
    "WINDOW w AS (PARTITION BY channel ORDER BY editors DESC, page) QUALIFY row_number() OVER w <= 10"
)
