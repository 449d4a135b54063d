"""Customer demographics: customers joined to their surveys, survey XML shredded
into typed columns, then grouping-set, rollup, cube, ranking and share reports.

The import job mirrors a relational extract: the joined rows are read in
parallel key ranges, staged as a delimited text table, shredded into a Parquet
table of text columns, then typed into the final Parquet table.

Reports over the typed rows are single aggregations: grouping sets, rollups
and cubes are computed in one pass with Spark's ``Expand``, and shares of the
grand total divide by a scalar subquery instead of a window over all rows, so
no step funnels the data into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.xml import MALFORMED, date_prefix, shred_xml
from ridgeline.operators.aggregates import count_by, count_rows, cube_agg, grouping_sets_agg, rollup_agg
from ridgeline.operators.windows import rank_family
from ridgeline.session import configure, read_table, run_dir
from ridgeline.sinks.tables import drop_table, insert_overwrite
from ridgeline.sources.files import read_delimited_table, write_delimited_table

# The 13 child elements of a survey document, in document order.
SURVEY_FIELDS = [
    "TotalPurchaseYTD",
    "DateFirstPurchase",
    "BirthDate",
    "MaritalStatus",
    "YearlyIncome",
    "Gender",
    "TotalChildren",
    "NumberChildrenAtHome",
    "Education",
    "Occupation",
    "HomeOwnerFlag",
    "NumberCarsOwned",
    "CommuteDistance",
]

# Target type of each shredded field in the typed table.
SURVEY_TYPES = {
    "TotalPurchaseYTD": "decimal(15,2)",
    "DateFirstPurchase": "timestamp_ntz",
    "BirthDate": "timestamp_ntz",
    "TotalChildren": "tinyint",
    "NumberChildrenAtHome": "tinyint",
    "NumberCarsOwned": "tinyint",
}

YTD = "totalpurchaseytd"
COUNT_NAME = "num_of_occurence"
SUM_NAME = "total_purchase_ytd"


def join_surveys(accounts: DataFrame, surveys: DataFrame) -> DataFrame:
    """Customers inner-joined to their surveys, keeping the customer's modified date."""
    return accounts.select("customerid", "accountnumber", "customertype", "territoryid", "modifieddate").join(
        surveys.select("customerid", "demographics"), "customerid", "inner"
    ).select("customerid", "accountnumber", "customertype", "demographics", "territoryid", "modifieddate")


def shred_surveys(joined: DataFrame, id_col: str = "customerid") -> DataFrame:
    """One row per joined row: the id and the 13 survey fields as text."""
    doc = shred_xml(F.col("demographics"), SURVEY_FIELDS)
    return joined.select(F.col(id_col).alias("CustomerID"), doc.alias("_doc")).select(
        "CustomerID", *[F.col("_doc").getField(f).alias(f) for f in SURVEY_FIELDS]
    )


def typed_field(field: str, text: Column) -> Column:
    """A survey field's text as its type; null if it does not convert."""
    target = SURVEY_TYPES.get(field)
    if target == "timestamp_ntz":
        return date_prefix(text).cast("timestamp_ntz")
    return text if target is None else text.try_cast(target)


def type_surveys(shredded: DataFrame) -> DataFrame:
    """Cast shredded text into typed, lower-case columns; bad text gives null."""
    cols = [F.col("CustomerID").alias("customerid")]
    for f in SURVEY_FIELDS:
        cols.append(typed_field(f, F.col(f)).alias(f.lower()))
    return shredded.select(*cols)


def joined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customers inner-joined to their surveys from the two source tables."""
    configure(spark)
    return join_surveys(read_table(spark, root, "customer_accounts"), read_table(spark, root, "individual_surveys"))


def survey_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed survey rows, one per customer present in both tables."""
    return type_surveys(shred_surveys(joined_rows(spark, root)))


def customer_survey_join(spark: SparkSession, root: str) -> DataFrame:
    """Customers joined to their surveys, keeping the customer's modified date."""
    return joined_rows(spark, root)


def survey_xml_shred(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's 13 XML fields as text columns, with the customer id."""
    return shred_surveys(joined_rows(spark, root))


def survey_typed(spark: SparkSession, root: str) -> DataFrame:
    """Survey fields typed (decimal, date-time, tinyint) under lower-case names."""
    return survey_rows(spark, root)


JOINED_DDL = (
    "customerid bigint, accountnumber string, customertype string, demographics string, "
    "territoryid int, modifieddate timestamp_ntz"
)
IMPORT_RANGES = 4


def import_demographics(
    spark: SparkSession, joined: DataFrame, base: str, staging_table: str, ranges: int = IMPORT_RANGES
) -> str:
    """Run the import job; returns the location of the typed demographics table.

    1. The joined rows are split into ``ranges`` key ranges of
       ``customerid`` (one task and one part file per range) and staged as a
       delimited text table. Four ranges mirror a database import limited to
       four connections; raise ``ranges`` with the data volume.
    2. The staged rows are read back and the 13 survey fields shredded into
       an untyped Parquet staging table.
    3. The typed table is insert-overwritten from the staging table, and the
       staging table is dropped.
    """
    text_path = base + "/customer_survey_text"
    write_delimited_table(joined.repartitionByRange(ranges, "customerid"), text_path)
    staged = read_delimited_table(spark, text_path, JOINED_DDL)
    shred_surveys(staged).write.mode("overwrite").saveAsTable(staging_table)
    typed_path = base + "/customer_demographics"
    insert_overwrite(type_surveys(spark.table(staging_table)), typed_path)
    drop_table(spark, staging_table)
    return typed_path


def demographics_import(spark: SparkSession, root: str) -> DataFrame:
    """The whole import job; returns the stored typed demographics table."""
    base = run_dir(spark, "demographics_import")
    staging = "survey_text_" + base.rsplit("-", 1)[-1]
    return spark.read.parquet(import_demographics(spark, joined_rows(spark, root), base, staging))


def import_rejects(accounts: DataFrame, surveys: DataFrame) -> DataFrame:
    """Customers and surveys that the import leaves out or stores with damaged values, with the first reason that applies."""
    sides = accounts.select("customerid", F.lit(True).alias("_account")).join(
        surveys.select("customerid", "demographics", F.lit(True).alias("_survey")), "customerid", "full"
    )
    read = sides.withColumn("_doc", shred_xml(F.col("demographics"), [*SURVEY_FIELDS, MALFORMED]))
    texts = {f: F.col("_doc").getField(f) for f in SURVEY_TYPES}
    damaged = F.array(*(text.isNotNull() & typed_field(f, text).isNull() for f, text in texts.items()))
    reason = (
        F.when(F.col("_survey").isNull(), "no_survey")
        .when(F.col("_account").isNull(), "no_customer")
        .when(F.col("demographics").isNull(), "no_document")
        .when(F.col("_doc").isNull() | F.col("_doc").getField(MALFORMED).isNotNull(), "malformed")
        .when(F.array_contains(damaged, True), "bad_value")
    )
    return read.select("customerid", reason.alias("reason"), "demographics").where("reason is not null")


def demographics_import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every customer and survey that the demographics import does not store undamaged, with the reason."""
    configure(spark)
    return import_rejects(read_table(spark, root, "customer_accounts"), read_table(spark, root, "individual_surveys"))


# Plain counts per key combination.


def survey_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of typed survey rows."""
    return survey_row_count_of(survey_rows(spark, root))


def survey_row_count_of(rows: DataFrame) -> DataFrame:
    """Number of typed survey rows."""
    return count_rows(rows, COUNT_NAME)


def survey_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed customers per gender."""
    return survey_gender_counts_of(survey_rows(spark, root))


def survey_gender_counts_of(rows: DataFrame) -> DataFrame:
    """Surveyed customers per gender."""
    return count_by(rows, ["gender"], COUNT_NAME)


def survey_marital_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed customers per marital status and gender."""
    return survey_marital_gender_counts_of(survey_rows(spark, root))


def survey_marital_gender_counts_of(rows: DataFrame) -> DataFrame:
    """Surveyed customers per marital status and gender."""
    return count_by(rows, ["maritalstatus", "gender"], COUNT_NAME)


def survey_gender_income_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed customers per gender and income band."""
    return survey_gender_income_counts_of(survey_rows(spark, root))


def survey_gender_income_counts_of(rows: DataFrame) -> DataFrame:
    """Surveyed customers per gender and income band."""
    return count_by(rows, ["gender", "yearlyincome"], COUNT_NAME)


def survey_marital_gender_income_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed customers per marital status, gender and income band."""
    return survey_marital_gender_income_counts_of(survey_rows(spark, root))


def survey_marital_gender_income_counts_of(rows: DataFrame) -> DataFrame:
    """Surveyed customers per marital status, gender and income band."""
    return count_by(rows, ["maritalstatus", "gender", "yearlyincome"], COUNT_NAME)


# Grouping sets, rollups and cubes.


def _count():
    return F.count(F.lit(1)).alias(COUNT_NAME)


def _sum():
    return F.sum(YTD).alias(SUM_NAME)


MGYE = ["maritalstatus", "gender", "yearlyincome", "education"]


def survey_sets_mg_y_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over the sets (marital status, gender), (income) and the grand total."""
    return survey_sets_mg_y_counts_of(survey_rows(spark, root))


def survey_sets_mg_y_counts_of(rows: DataFrame) -> DataFrame:
    """Counts over the sets (marital status, gender), (income) and the grand total."""
    keys = ["maritalstatus", "gender", "yearlyincome"]
    sets = [["maritalstatus", "gender"], ["yearlyincome"], []]
    return grouping_sets_agg(rows, keys, sets, [_count()], with_id=False)


def survey_sets_mg_ye_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over the sets (marital status, gender), (income, education) and the grand total."""
    return survey_sets_mg_ye_counts_of(survey_rows(spark, root))


def survey_sets_mg_ye_counts_of(rows: DataFrame) -> DataFrame:
    """Counts over the sets (marital status, gender), (income, education) and the grand total."""
    sets = [["maritalstatus", "gender"], ["yearlyincome", "education"], []]
    return grouping_sets_agg(rows, MGYE, sets, [_count()], with_id=False)


def survey_sets_counts_with_level(spark: SparkSession, root: str) -> DataFrame:
    """Counts over (marital status, gender), (income, education) and the total, with grouping levels."""
    return survey_sets_counts_with_level_of(survey_rows(spark, root))


def survey_sets_counts_with_level_of(rows: DataFrame) -> DataFrame:
    """Counts over (marital status, gender), (income, education) and the total, with grouping levels."""
    sets = [["maritalstatus", "gender"], ["yearlyincome", "education"], []]
    return grouping_sets_agg(rows, MGYE, sets, [_count()]).orderBy("grouping_id")


def survey_ytd_sets_sum(spark: SparkSession, root: str) -> DataFrame:
    """Purchases summed over (marital status, gender), (income, education) and the total, with levels."""
    return survey_ytd_sets_sum_of(survey_rows(spark, root))


def survey_ytd_sets_sum_of(rows: DataFrame) -> DataFrame:
    """Purchases summed over (marital status, gender), (income, education) and the total, with levels."""
    sets = [["maritalstatus", "gender"], ["yearlyincome", "education"], []]
    return grouping_sets_agg(rows, MGYE, sets, [_sum()])


def survey_ytd_prefix_sets_sum(spark: SparkSession, root: str) -> DataFrame:
    """Purchases summed over the five prefixes of (marital status, gender, income, education)."""
    return survey_ytd_prefix_sets_sum_of(survey_rows(spark, root))


def survey_ytd_prefix_sets_sum_of(rows: DataFrame) -> DataFrame:
    """Purchases summed over the five prefixes of (marital status, gender, income, education)."""
    sets = [MGYE[:i] for i in range(len(MGYE), -1, -1)]
    return grouping_sets_agg(rows, MGYE, sets, [_sum()])


def survey_ytd_rollup_income_education(spark: SparkSession, root: str) -> DataFrame:
    """Purchase subtotals rolled up over income band and education."""
    return survey_ytd_rollup_income_education_of(survey_rows(spark, root))


def survey_ytd_rollup_income_education_of(rows: DataFrame) -> DataFrame:
    """Purchase subtotals rolled up over income band and education."""
    return rollup_agg(rows, ["yearlyincome", "education"], [_sum()])


def survey_ytd_rollup_income_education_gender(spark: SparkSession, root: str) -> DataFrame:
    """Purchase subtotals rolled up over income band, education and gender."""
    return survey_ytd_rollup_income_education_gender_of(survey_rows(spark, root))


def survey_ytd_rollup_income_education_gender_of(rows: DataFrame) -> DataFrame:
    """Purchase subtotals rolled up over income band, education and gender."""
    return rollup_agg(rows, ["yearlyincome", "education", "gender"], [_sum()])


def survey_ytd_cube_income_education(spark: SparkSession, root: str) -> DataFrame:
    """Purchases summed over every subset of income band and education."""
    return survey_ytd_cube_income_education_of(survey_rows(spark, root))


def survey_ytd_cube_income_education_of(rows: DataFrame) -> DataFrame:
    """Purchases summed over every subset of income band and education."""
    return cube_agg(rows, ["yearlyincome", "education"], [_sum()])


def survey_ytd_cube_income_education_marital(spark: SparkSession, root: str) -> DataFrame:
    """Purchases summed over every subset of income band, education and marital status."""
    return survey_ytd_cube_income_education_marital_of(survey_rows(spark, root))


def survey_ytd_cube_income_education_marital_of(rows: DataFrame) -> DataFrame:
    """Purchases summed over every subset of income band, education and marital status."""
    return cube_agg(rows, ["yearlyincome", "education", "maritalstatus"], [_sum()])


# Ranking and shares of the grand total.


def survey_ytd_rank_family(spark: SparkSession, root: str) -> DataFrame:
    """Rank, dense rank, cumulative distribution and percent rank of purchases per income band."""
    return survey_ytd_rank_family_of(survey_rows(spark, root))


def survey_ytd_rank_family_of(rows: DataFrame) -> DataFrame:
    """Rank, dense rank, cumulative distribution and percent rank of purchases per income band."""
    rows = rows.select("customerid", "yearlyincome", YTD)
    return rank_family(rows, ["yearlyincome"], YTD, descending=True)


def share_of(amount, total):
    """``amount / total`` as a double; null when the total is zero or null."""
    return F.try_divide(amount.cast("double"), total)


def shares(rows: DataFrame, keys: list[str], out: str, measure: str = YTD) -> DataFrame:
    """Per group of ``keys``, its summed measure as a fraction of the grand total.

    The grand total is the sum of the group sums, taken as a scalar subquery
    over the aggregated groups. Both read the same aggregation exchange, so
    the input is scanned once, and no step gathers rows into one partition.
    """
    groups = rows.groupBy(*keys).agg(F.sum(measure).alias("_amount"))
    total = groups.agg(F.sum("_amount").cast("double")).scalar()
    return groups.select(*keys, share_of(F.col("_amount"), total).alias(out))


def share_by_segment(rows: DataFrame, segment: list[str], measure: str = YTD) -> DataFrame:
    """Per segment, its summed measure as a fraction of the grand total."""
    return shares(rows, segment, "percentage_of_purchase", measure)


def survey_ytd_share_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's purchases as a fraction of all customers' purchases."""
    return survey_ytd_share_per_customer_of(survey_rows(spark, root))


def survey_ytd_share_per_customer_of(rows: DataFrame) -> DataFrame:
    """Each customer's purchases as a fraction of all customers' purchases."""
    return shares(rows, ["customerid"], "percentage")


def survey_ytd_share_gender_income(spark: SparkSession, root: str) -> DataFrame:
    """Share of all purchases per gender and income band, sorted by share."""
    return survey_ytd_share_gender_income_of(survey_rows(spark, root))


def survey_ytd_share_gender_income_of(rows: DataFrame) -> DataFrame:
    """Share of all purchases per gender and income band, sorted by share."""
    return share_by_segment(rows, ["gender", "yearlyincome"]).orderBy("percentage_of_purchase")


def survey_ytd_share_marital_income_education(spark: SparkSession, root: str) -> DataFrame:
    """Share of all purchases per marital status, income band and education."""
    return survey_ytd_share_marital_income_education_of(survey_rows(spark, root))


def survey_ytd_share_marital_income_education_of(rows: DataFrame) -> DataFrame:
    """Share of all purchases per marital status, income band and education."""
    return share_by_segment(rows, ["maritalstatus", "yearlyincome", "education"])


def survey_ytd_share_marital_gender_income(spark: SparkSession, root: str) -> DataFrame:
    """Share of all purchases per marital status, gender and income band."""
    return survey_ytd_share_marital_gender_income_of(survey_rows(spark, root))


def survey_ytd_share_marital_gender_income_of(rows: DataFrame) -> DataFrame:
    """Share of all purchases per marital status, gender and income band."""
    return share_by_segment(rows, ["maritalstatus", "gender", "yearlyincome"])


def report_builders():
    """Every demographic report as a function of the typed survey rows, by name."""
    return {
        "survey_row_count": survey_row_count_of,
        "survey_gender_counts": survey_gender_counts_of,
        "survey_marital_gender_counts": survey_marital_gender_counts_of,
        "survey_gender_income_counts": survey_gender_income_counts_of,
        "survey_marital_gender_income_counts": survey_marital_gender_income_counts_of,
        "survey_sets_mg_y_counts": survey_sets_mg_y_counts_of,
        "survey_sets_mg_ye_counts": survey_sets_mg_ye_counts_of,
        "survey_sets_counts_with_level": survey_sets_counts_with_level_of,
        "survey_ytd_sets_sum": survey_ytd_sets_sum_of,
        "survey_ytd_prefix_sets_sum": survey_ytd_prefix_sets_sum_of,
        "survey_ytd_rollup_income_education": survey_ytd_rollup_income_education_of,
        "survey_ytd_rollup_income_education_gender": survey_ytd_rollup_income_education_gender_of,
        "survey_ytd_cube_income_education": survey_ytd_cube_income_education_of,
        "survey_ytd_cube_income_education_marital": survey_ytd_cube_income_education_marital_of,
        "survey_ytd_rank_family": survey_ytd_rank_family_of,
        "survey_ytd_share_per_customer": survey_ytd_share_per_customer_of,
        "survey_ytd_share_gender_income": survey_ytd_share_gender_income_of,
        "survey_ytd_share_marital_income_education": survey_ytd_share_marital_income_education_of,
        "survey_ytd_share_marital_gender_income": survey_ytd_share_marital_gender_income_of,
    }


def write_reports(typed: DataFrame, folder: str) -> None:
    """Write every report from one typed survey table (for example the stored
    output of the import job), so the XML is parsed once for all reports."""
    rows = typed.persist()
    try:
        for name, build in report_builders().items():
            build(rows).write.mode("overwrite").parquet(f"{folder}/{name}")
    finally:
        rows.unpersist()


# DuckDB statements over the same tables. DuckDB has no XML reader, so each
# field is taken with a regular expression from documents that are complete
# (closed by the root's end tag).


def _field_sql(name: str) -> str:
    pattern = f"<(?:[A-Za-z_][\\w.-]*:)?{name}>([^<]*)</(?:[A-Za-z_][\\w.-]*:)?{name}>"
    return (
        f"CASE WHEN ok AND regexp_matches(demographics, '{pattern}') "
        f"THEN regexp_extract(demographics, '{pattern}', 1) END AS {name}"
    )


SURVEY_SHRED_CTE = (
    "WITH j AS (SELECT a.customerid, s.demographics, "
    "coalesce(regexp_matches(s.demographics, '</(?:[A-Za-z_][\\w.-]*:)?IndividualSurvey>\\s*$'), false) AS ok "
    "FROM customer_accounts a JOIN individual_surveys s ON a.customerid = s.customerid), "
    "x AS (SELECT customerid AS CustomerID, " + ", ".join(_field_sql(f) for f in SURVEY_FIELDS) + " FROM j), "
    "t AS (SELECT CustomerID AS customerid, "
    "TRY_CAST(TotalPurchaseYTD AS DECIMAL(15,2)) AS totalpurchaseytd, "
    "CAST(try_strptime(substr(DateFirstPurchase, 1, 10), '%Y-%m-%d') AS TIMESTAMP) AS datefirstpurchase, "
    "CAST(try_strptime(substr(BirthDate, 1, 10), '%Y-%m-%d') AS TIMESTAMP) AS birthdate, "
    "MaritalStatus AS maritalstatus, YearlyIncome AS yearlyincome, Gender AS gender, "
    "CASE WHEN regexp_matches(TotalChildren, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST(TotalChildren AS TINYINT) END AS totalchildren, "
    "CASE WHEN regexp_matches(NumberChildrenAtHome, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST(NumberChildrenAtHome AS TINYINT) END AS numberchildrenathome, "
    "Education AS education, Occupation AS occupation, HomeOwnerFlag AS homeownerflag, "
    "CASE WHEN regexp_matches(NumberCarsOwned, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST(NumberCarsOwned AS TINYINT) END AS numbercarsowned, "
    "CommuteDistance AS commutedistance FROM x) "
)

CUSTOMER_SURVEY_JOIN_SQL = (
    "SELECT a.customerid, a.accountnumber, a.customertype, s.demographics, a.territoryid, a.modifieddate "
    "FROM customer_accounts a JOIN individual_surveys s ON a.customerid = s.customerid"
)
SURVEY_XML_SHRED_SQL = SURVEY_SHRED_CTE + "SELECT * FROM x"
SURVEY_TYPED_SQL = SURVEY_SHRED_CTE + "SELECT * FROM t"
DEMOGRAPHICS_IMPORT_SQL = SURVEY_TYPED_SQL
SURVEY_ROW_COUNT_SQL = SURVEY_SHRED_CTE + "SELECT count(*) AS num_of_occurence FROM t"
SURVEY_GENDER_COUNTS_SQL = SURVEY_SHRED_CTE + "SELECT gender, count(*) AS num_of_occurence FROM t GROUP BY 1"
SURVEY_MARITAL_GENDER_COUNTS_SQL = (
    SURVEY_SHRED_CTE + "SELECT maritalstatus, gender, count(*) AS num_of_occurence FROM t GROUP BY 1, 2"
)
SURVEY_GENDER_INCOME_COUNTS_SQL = (
    SURVEY_SHRED_CTE + "SELECT gender, yearlyincome, count(*) AS num_of_occurence FROM t GROUP BY 1, 2"
)
SURVEY_MARITAL_GENDER_INCOME_COUNTS_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT maritalstatus, gender, yearlyincome, count(*) AS num_of_occurence FROM t GROUP BY 1, 2, 3"
)
SURVEY_SETS_MG_Y_COUNTS_SQL = (
    SURVEY_SHRED_CTE + "SELECT maritalstatus, gender, yearlyincome, count(*) AS num_of_occurence FROM t "
    "GROUP BY GROUPING SETS ((maritalstatus, gender), (yearlyincome), ())"
)
SURVEY_SETS_MG_YE_COUNTS_SQL = (
    SURVEY_SHRED_CTE + "SELECT maritalstatus, gender, yearlyincome, education, count(*) AS num_of_occurence FROM t "
    "GROUP BY GROUPING SETS ((maritalstatus, gender), (yearlyincome, education), ())"
)
SURVEY_SETS_COUNTS_WITH_LEVEL_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(maritalstatus, gender, yearlyincome, education) AS BIGINT) AS grouping_id, "
    "maritalstatus, gender, yearlyincome, education, count(*) AS num_of_occurence FROM t "
    "GROUP BY GROUPING SETS ((maritalstatus, gender), (yearlyincome, education), ()) ORDER BY 1"
)
SURVEY_YTD_SETS_SUM_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(maritalstatus, gender, yearlyincome, education) AS BIGINT) AS grouping_id, "
    "maritalstatus, gender, yearlyincome, education, CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd "
    "FROM t GROUP BY GROUPING SETS ((maritalstatus, gender), (yearlyincome, education), ())"
)
SURVEY_YTD_PREFIX_SETS_SUM_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(maritalstatus, gender, yearlyincome, education) AS BIGINT) AS grouping_id, "
    "maritalstatus, gender, yearlyincome, education, CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd "
    "FROM t GROUP BY GROUPING SETS ((maritalstatus, gender, yearlyincome, education), "
    "(maritalstatus, gender, yearlyincome), (maritalstatus, gender), (maritalstatus), ())"
)
SURVEY_YTD_ROLLUP_INCOME_EDUCATION_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(yearlyincome, education) AS BIGINT) AS grouping_id, yearlyincome, education, "
    "CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd FROM t "
    "GROUP BY GROUPING SETS ((yearlyincome, education), (yearlyincome), ())"
)
SURVEY_YTD_ROLLUP_INCOME_EDUCATION_GENDER_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(yearlyincome, education, gender) AS BIGINT) AS grouping_id, yearlyincome, education, "
    "gender, CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd FROM t "
    "GROUP BY GROUPING SETS ((yearlyincome, education, gender), (yearlyincome, education), (yearlyincome), ())"
)
SURVEY_YTD_CUBE_INCOME_EDUCATION_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(yearlyincome, education) AS BIGINT) AS grouping_id, yearlyincome, education, "
    "CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd FROM t "
    "GROUP BY GROUPING SETS ((yearlyincome, education), (yearlyincome), (education), ())"
)
SURVEY_YTD_CUBE_INCOME_EDUCATION_MARITAL_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT CAST(grouping_id(yearlyincome, education, maritalstatus) AS BIGINT) AS grouping_id, yearlyincome, "
    "education, maritalstatus, CAST(sum(totalpurchaseytd) AS DECIMAL(25,2)) AS total_purchase_ytd FROM t "
    "GROUP BY CUBE (yearlyincome, education, maritalstatus)"
)
SURVEY_YTD_RANK_FAMILY_SQL = (
    SURVEY_SHRED_CTE
    + "SELECT customerid, yearlyincome, totalpurchaseytd, "
    "CAST(rank() OVER w AS INTEGER) AS rnk, CAST(dense_rank() OVER w AS INTEGER) AS dense_rnk, "
    "cume_dist() OVER w AS cume_dist, percent_rank() OVER w AS pct_rank FROM t "
    "WINDOW w AS (PARTITION BY yearlyincome ORDER BY totalpurchaseytd DESC NULLS LAST)"
)
_TOTAL = "(SELECT CAST(sum(totalpurchaseytd) AS DOUBLE) FROM t)"
_SHARE = f"CASE WHEN {_TOTAL} <> 0 THEN CAST(sum(totalpurchaseytd) AS DOUBLE) / {_TOTAL} END"
SURVEY_YTD_SHARE_PER_CUSTOMER_SQL = (
    SURVEY_SHRED_CTE + f"SELECT customerid, {_SHARE} AS percentage FROM t GROUP BY customerid"
)
SURVEY_YTD_SHARE_GENDER_INCOME_SQL = (
    SURVEY_SHRED_CTE + f"SELECT gender, yearlyincome, {_SHARE} AS percentage_of_purchase FROM t GROUP BY 1, 2"
)
SURVEY_YTD_SHARE_MARITAL_INCOME_EDUCATION_SQL = (
    SURVEY_SHRED_CTE
    + f"SELECT maritalstatus, yearlyincome, education, {_SHARE} AS percentage_of_purchase FROM t GROUP BY 1, 2, 3"
)
SURVEY_YTD_SHARE_MARITAL_GENDER_INCOME_SQL = (
    SURVEY_SHRED_CTE
    + f"SELECT maritalstatus, gender, yearlyincome, {_SHARE} AS percentage_of_purchase FROM t GROUP BY 1, 2, 3"
)
