"""Column functions that render report cells, rows, headers and study labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens import settings

# Default phrases of the report's section title and edit summary.
TITLE_PHRASE = "Top articles by platform traffic on"
SUMMARY_PHRASE = "Platform traffic report for"

# Column headings of the report table, after the three dated ones are filled in.
TABLE_OPEN = '{| class="wikitable sortable"'
TABLE_CLOSE = "|}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_limit_text(count, limit) -> Column:
    """'< limit' for a hidden count (0), else the plain decimal; NULL stays NULL."""
    count = _col(count)
    return F.when(count == 0, F.lit(f"< {limit}")).otherwise(count.cast("string"))


def blank_if_null(count) -> Column:
    """The plain decimal of a count, or empty text when it is NULL."""
    return F.coalesce(_col(count).cast("string"), F.lit(""))


def mask_columns(privacy_threshold: int = settings.PRIVACY_THRESHOLD) -> dict[str, Column]:
    """Display texts of a report row's counts, with hidden zeros shown as lower limits."""
    return {
        "yesterday_text": lower_limit_text("sviewsyesterday", privacy_threshold),
        "total_text": blank_if_null("total_views"),
        "watchers_text": lower_limit_text("watchers", settings.HIDDEN_WATCHERS_BELOW),
        "visiting_text": lower_limit_text("visitingwatchers", settings.HIDDEN_WATCHERS_BELOW),
    }


def report_row_text(rank, source, title, sviews, yesterday_text, total_text,
                    watchers_text, visiting_text) -> Column:
    """One wikitable row: '|-' and eight cells, each line ending with a line break."""
    cells = [
        _col(rank).cast("string"),
        _col(source),
        F.concat(F.lit("[[w:"), _col(title), F.lit("|"), _col(title), F.lit("]]")),
        _col(sviews).cast("string"),
        _col(yesterday_text),
        _col(total_text),
        _col(watchers_text),
        _col(visiting_text),
    ]
    parts = [F.lit("|-\n")]
    for c in cells:
        parts += [F.lit("|"), c, F.lit("\n")]
    return F.concat(*parts)


def report_header_text(day, title_phrase: str = TITLE_PHRASE) -> Column:
    """Section title, signature line and column headings of a day's report table."""
    day = _col(day)
    prev = F.date_sub(day, 1)
    md = F.date_format(day, "MM-dd")
    lines = [
        F.concat(F.lit(f"== {title_phrase} "), F.date_format(day, "yyyy-MM-dd"), F.lit(" ==")),
        F.lit("Last updated on ~~~~~"),
        F.lit(""),
        F.lit(TABLE_OPEN),
        F.lit("!Rank"),
        F.lit("!Platform"),
        F.lit("!Article"),
        F.concat(F.lit("!Platform traffic "), md),
        F.concat(F.lit("!Platform traffic "), F.date_format(prev, "MM-dd")),
        F.concat(F.lit("!All traffic "), md),
        F.lit("!Watchers"),
        F.lit("!Visiting watchers"),
    ]
    parts = []
    for line in lines:
        parts += [line, F.lit("\n")]
    return F.concat(*parts)


def report_summary_text(day, summary_phrase: str = SUMMARY_PHRASE) -> Column:
    """Edit summary naming the data date."""
    return F.concat(F.lit(summary_phrase + " "), F.date_format(_col(day), "yyyy-MM-dd"))


def fixed_decimals(x, places: int = 3) -> Column:
    """A double written with exactly ``places`` decimals, rounded like C's printf (and Python's '%.Nf').

    The exact binary value is rounded to nearest, ties to even. Java's
    formatter instead rounds the shortest decimal form half-up, which differs on
    values such as 1.3125 or 0.0055; here the product x * 10^places is split
    into its rounded value and exact error term (Dekker's two-product) so the
    comparison with the midpoint is exact, all in native double arithmetic.
    """
    v = _col(x).cast("double")
    a = F.abs(v)
    scale = float(10 ** places)
    p = a * F.lit(scale)
    c = a * F.lit(134217729.0)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p)
    d = (p - f) - F.lit(0.5)
    up = (d > 0) | ((d == 0) & ((err > 0) | ((err == 0) & (F.pmod(f, F.lit(2)) == 1))))
    k = (f + F.when(up, 1).otherwise(0)).cast("bigint")
    unit = 10 ** places
    text = F.concat(
        F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(k / F.lit(unit)).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(k, F.lit(unit)).cast("string"), places, "0"),
    )
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).otherwise(text)


def fixed3(x) -> Column:
    """A number with exactly three decimals."""
    return fixed_decimals(x, 3)


def interval_label(mean, lo, hi) -> Column:
    """'mean [lo-hi]' with three decimals each."""
    return F.concat(fixed3(mean), F.lit(" ["), fixed3(lo), F.lit("-"), fixed3(hi), F.lit("]"))


def count_share_label(n, share) -> Column:
    """'n (share)' with the share to three decimals."""
    return F.concat(_col(n).cast("string"), F.lit(" ("), fixed3(share), F.lit(")"))
