"""Credit card samples: the first cards of each type, a balanced sample stored
as a table, and even buckets over that sample.

Per-type numbering filters on ``row_number() <= n``, which Spark executes with
a partial per-task limit before the shuffle, so a card type holding most of
the rows never concentrates more than ``n`` rows per map task on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.windows import first_n_per_group, ntile_buckets
from ridgeline.session import configure, read_table, run_dir
from ridgeline.sinks.tables import create_table_as

CARD_COLUMNS = ["creditcardid", "cardnumber", "cardtype"]
SAMPLE_SIZE = 50
FIRST_CARDS = 9
BUCKETS = 5


def cards(spark: SparkSession, root: str) -> DataFrame:
    """Card id, number and type of every card."""
    configure(spark)
    return read_table(spark, root, "credit_cards").select(*CARD_COLUMNS)


def numbered_sample(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` cards of each type by ascending id, numbered from 1."""
    out = first_n_per_group(df, ["cardtype"], "creditcardid", n, "serial_no")
    return out.select(F.col("serial_no").cast("int"), *CARD_COLUMNS)


def cards_first_nine_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The first nine cards of each type by ascending id, numbered from 1."""
    return numbered_sample(cards(spark, root), FIRST_CARDS)


def store_sample(spark: SparkSession, root: str) -> str:
    """Store the balanced sample as a new table and return its location."""
    path = run_dir(spark, "cards_sample") + "/card_sample"
    create_table_as(numbered_sample(cards(spark, root), SAMPLE_SIZE), path)
    return path


def cards_sample_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Up to 50 cards per type (the smallest ids), stored as a table and read back."""
    return spark.read.parquet(store_sample(spark, root))


def sample_buckets(sample: DataFrame) -> DataFrame:
    """Five even groups per card type over the sample, in ascending id order."""
    out = ntile_buckets(sample, ["cardtype"], "creditcardid", BUCKETS, "groups")
    return out.select(F.col("groups").cast("int"), *CARD_COLUMNS).orderBy("groups")


def cards_sample_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The balanced sample split into five even groups per card type, sorted by group."""
    return sample_buckets(numbered_sample(cards(spark, root), SAMPLE_SIZE))


_NUMBERED = (
    "SELECT CAST(row_number() OVER (PARTITION BY cardtype ORDER BY creditcardid) AS INTEGER) AS serial_no, "
    "creditcardid, cardnumber, cardtype FROM credit_cards"
)
CARDS_FIRST_NINE_PER_TYPE_SQL = f"SELECT * FROM ({_NUMBERED}) WHERE serial_no <= 9"
CARDS_SAMPLE_PER_TYPE_SQL = f"SELECT * FROM ({_NUMBERED}) WHERE serial_no <= 50"
CARDS_SAMPLE_BUCKETS_SQL = (
    "SELECT CAST(ntile(5) OVER (PARTITION BY cardtype ORDER BY creditcardid) AS INTEGER) AS groups, "
    f"creditcardid, cardnumber, cardtype FROM ({_NUMBERED}) WHERE serial_no <= 50 ORDER BY groups"
)
