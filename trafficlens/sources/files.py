"""Text-file edges of the jobs: report TSVs, cohort and watcher TSVs, and saved study tables.

All TSV files are UTF-8 with tab separators. Fields holding a tab, a double
quote or a line break are quoted with double quotes (inner quotes doubled), a
NULL is an empty field, and white space is kept as it is, so a write followed
by a read with the declared schema gives back the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.logs import as_date

TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Reading: an empty unquoted field is NULL, while a quoted empty field ("") stays empty
# text. The reader maps a field equal to ``nullValue`` to NULL, so it is set to a control
# character that no report field consists of.
# A quoted title may hold line breaks, so a report is read as a whole; files of numbers are split at any line.
NUMBERS_READ_OPTIONS = {**TSV_OPTIONS, "nullValue": "\u0001"}
TSV_READ_OPTIONS = {**NUMBERS_READ_OPTIONS, "multiLine": "true"}

REPORT_FIELDS = ["source", "page_id", "sviews", "sviewsyesterday", "total_views", "watchers",
                 "visitingwatchers", "page_title"]
REPORT_TSV_SCHEMA = (
    "source string, page_id bigint, sviews bigint, sviewsyesterday bigint, total_views bigint, "
    "watchers bigint, visitingwatchers bigint, page_title string"
)
REPORT_HEADER_LINE = "\t".join(REPORT_FIELDS)


def report_folder(base: str, lang: str, day) -> str:
    """Folder of one language's report for one day."""
    return f"{base.rstrip('/')}/lang={lang}/date={as_date(day).isoformat()}"


def write_report_tsv(report: DataFrame, base: str, reports: DataFrame | None = None) -> None:
    """Write report rows (with ``date`` and ``lang``) as one TSV file in a folder per language and day.

    Only the folders of the reports written are replaced; other languages and days stay. ``reports`` lists
    (``lang``, ``date``) that must exist even without rows; such a file holds only the header. A report is small,
    as all its rows are above the privacy threshold, so its lines are gathered in one aggregate.
    """
    line = F.to_csv(F.struct(*REPORT_FIELDS), {k: v for k, v in TSV_OPTIONS.items() if k not in ("encoding", "lineSep")})
    texts = report.groupBy("lang", "date").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    if reports is not None:
        texts = texts.join(reports.select("lang", "date").distinct(), ["lang", "date"], "full")
    lines = F.concat(F.array(F.lit(REPORT_HEADER_LINE)), F.coalesce("lines", F.array().cast("array<string>")))
    (texts.select("lang", "date", F.array_join(lines, "\n").alias("value"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
          .partitionBy("lang", "date").text(base))


def read_reports(spark: SparkSession, base: str) -> DataFrame:
    """All reports in a folder with typed columns; ``lang`` and ``date`` come from the folders' names."""
    return (spark.read.schema(f"{REPORT_TSV_SCHEMA}, lang string, date date").option("header", "true")
            .options(**TSV_READ_OPTIONS).csv(base))


def read_report_tsv(spark: SparkSession, base: str, day, lang: str) -> DataFrame:
    """Read one language-day report back with typed columns; lang and date come from the folder."""
    d = as_date(day)
    rows = (spark.read.schema(REPORT_TSV_SCHEMA).option("header", "true").options(**TSV_READ_OPTIONS)
            .csv(report_folder(base, lang, d)))
    return rows.select(F.lit(d).alias("date"), F.lit(lang).alias("lang"), *REPORT_FIELDS)


def report_lines(spark: SparkSession, base: str, day, lang: str) -> DataFrame:
    """The data lines written for one language-day report, without the header; a quoted line break doesn't end a line."""
    d = as_date(day)
    text = spark.read.text(report_folder(base, lang, d), wholetext=True)
    lines = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")++)'), F.lit(1))
    return text.select(F.explode(lines).alias("line")).where(F.col("line") != REPORT_HEADER_LINE).select(
        F.lit(lang).alias("lang"), F.lit(d).alias("date"), "line")


def read_cohort_tsv(spark: SparkSession, path: str, view: str | None = "cohort") -> DataFrame:
    """Read a headerless (pageid, first_date) TSV of listed pages and register it as a SQL view.

    ``first_date`` keeps its 'yyyy_MM_dd' text; ``first_day`` is that text parsed (NULL if it does not parse).
    """
    df = (spark.read.schema("pageid bigint, first_date string").option("header", "false")
          .options(**NUMBERS_READ_OPTIONS).csv(path))
    df = df.withColumn("first_day", F.try_to_date("first_date", "yyyy_MM_dd"))
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_watchers_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a watcher TSV whose header's first heading is empty; that column is the page id."""
    df = (spark.read.schema("_c0 bigint, watchers bigint, visitingwatchers bigint").option("header", "true")
          .option("enforceSchema", "true").options(**NUMBERS_READ_OPTIONS).csv(path))
    return df.withColumnRenamed("_c0", "pageid")


def save_study_table(df: DataFrame, path: str) -> DataFrame:
    """Write a study table as Parquet (which keeps nested arrays and structs typed) and read it back.

    ``path`` must not exist yet; an existing folder is never replaced.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

