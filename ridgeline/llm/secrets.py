"""Secret scanning with built-in functions: patterns, and the entropy of random-looking strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
runs. Other strings are judged by the Shannon entropy of a window that slides
over them: it is updated by the character that enters and the one that leaves.
Strings on an allow-list are not reported. Time grows in proportion to the text,
however long its strings are and however many.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in order: pattern, group that must be long enough, and its least length.
PATTERNS = {
    "assign": (ASSIGNED, 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
#: Runs to look at. They begin where no character before belongs to them, and end where none after does.
CLASSES = {
    "hexadecimal": r"(?<![0-9A-Za-z{0}])[0-9A-F]{{24,}}+(?![0-9A-Za-z{0}])",
    "text": r"(?<![A-Za-z0-9+/_{0}-])[A-Za-z0-9+/_-]{{20,}}+={{0,2}}+(?!{0})",
}
#: Stands for each character that a pattern covers. It is no character of any text.
COVERED = "￿"
#: Bits per character from which a window looks random: in hexadecimal runs, and in text with letters of both cases or of one.
#: 99 of 100 random windows reach those of text: of 62 symbols in mixed case, of 32 in one case.
HEXADECIMAL_BITS, MIXED_BITS, ONE_CASE_BITS = 3.0, 3.64, 3.34
#: Strings that look random but are no secrets: without digits or without letters, paths of words, and well-known examples.
ALLOWED = r"^[^0-9]*+$|^[^A-Za-z]*+$|EXAMPLE|^[a-z]++(?:[/_-][a-z0-9]{1,12}+)++$"

#: Matches are put together in pieces of so many, since an array is copied whenever it grows.
PIECE = 256


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _parts(text: Column, pattern: str, group: int = 0) -> Column:
    """What lies before each match of ``pattern``, the match (null after the last one) and its ``group``."""
    expression = F.lit(pattern)
    return F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
    )


def spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` as (start, kind, end, value) in characters, where ``group`` has ``least`` or more.

    Matches are found from the left and do not overlap. The positions follow
    from the lengths of the matches and of what lies between them.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        kept = F.when(F.length(part["value"]) >= least, F.array(found)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    def piece(state: Column, parts: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("found"))
        return F.aggregate(parts, start, step, lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], x["found"]).alias("found")))

    def pieces(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(PIECE)), lambda at: F.slice(parts, at, F.lit(PIECE)))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    found = F.aggregate(_bound(_parts(text, pattern, group), pieces), start, piece, lambda x: x["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def covered(text: Column, pattern: str, group: int, least: int) -> Column:
    """The text with ``COVERED`` for each character of the matches that ``spans`` finds."""

    def written(part: Column) -> Column:
        whole = F.coalesce(part["whole"], F.lit(""))
        kept = F.length(part["value"]) >= least
        return F.concat(part["gap"], F.when(kept, F.repeat(F.lit(COVERED), F.length(whole))).otherwise(whole))

    return F.when(text.rlike(pattern), F.array_join(F.transform(_parts(text, pattern, group), written), "")).otherwise(text)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of a string.

    As the window moves, one character leaves it and one enters. How often the others
    in the window are the same tells how much the sum of n * log2(n) over the counts n changes.
    """
    weights = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    growth = F.array(*(F.lit(b - a) for a, b in zip(weights, weights[1:])))

    def changes(characters: Column) -> Column:
        def change(came: Column, at: Column) -> Column:
            others = F.slice(characters, F.greatest(at - window + 2, F.lit(1)), F.least(at, F.lit(window - 1)))

            def grown(character: Column) -> Column:
                return F.get(growth, F.size(F.filter(others, lambda x: x == character)))

            return grown(came) - F.when(at >= window, grown(F.get(characters, at - window))).otherwise(F.lit(0.0))

        return F.transform(characters, change)

    def step(state: Column, change: Column) -> Column:
        total, at = state["total"] + change, state["at"] + 1
        return F.struct(at.alias("at"), total.alias("total"), F.when(at >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit(weights[-1]).alias("least"))
    return F.aggregate(_bound(F.split(value, ""), changes), start, step, lambda x: math.log2(window) - x["least"] / window)


def _written(found: Column, kinds: list[str]) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(F.array_sort(found), lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in each document's whole text; a missing text counts as empty.

    Returns ``doc_id``, the number of spans of each pattern, ``base_sha256``
    (of the patterns' spans, written as kind:start:end) and ``spans``, which
    also has the random-looking strings that no pattern covers.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    rows = rows.select("doc_id", *(spans(text, k, *rule).alias(name) for k, (name, rule) in enumerate(PATTERNS.items())), text.alias("open"))
    for rule in PATTERNS.values():
        rows = rows.withColumn("open", covered(F.col("open"), *rule))
    classes = (spans(F.col("open"), len(PATTERNS) + k, runs.format(COVERED)).alias(name) for k, (name, runs) in enumerate(CLASSES.items()))
    rows = rows.select("doc_id", *PATTERNS, *classes).withColumn("base", F.concat(*PATTERNS))

    def random_looking(name: str) -> Column:
        def judge(x: Column) -> Column:
            value = x["value"]
            least = F.when(value.rlike("[a-z]") & value.rlike("[A-Z]"), MIXED_BITS).otherwise(ONE_CASE_BITS)
            least = F.lit(HEXADECIMAL_BITS) if name == "hexadecimal" else least
            return F.when(value.rlike(ALLOWED), F.lit(False)).otherwise(window_entropy(value) >= least)

        return F.filter(name, judge)

    more = F.concat(*map(random_looking, CLASSES))
    kinds = [*PATTERNS, *CLASSES]
    return rows.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_written(F.col("base"), kinds).cast("binary"), 256).alias("base_sha256"),
        _written(F.concat("base", more), kinds).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, root, "documents"))
