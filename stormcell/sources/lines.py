"""Parse raw uploaded reading lines (``station;date;time;value;quality``).

Every line is judged on its own: a line is cleaned (one leading byte-order mark,
surrounding white space and a trailing carriage return removed), split on ';'
and checked rule by rule. The first rule it breaks is its reject reason; a line
that breaks none becomes a typed reading. Parsing uses only built-in column
functions, so it runs in generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Reject reasons in the order they are checked.
REJECT_REASONS = ("blank", "field_count", "bad_station", "bad_date", "bad_time", "bad_value")

STATION_PATTERN = r"^[0-9]{5,6}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
VALUE_PATTERN = r"^-?[0-9]+\.[0-9]+\z"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding white space (incl. CR)."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """source, line_no, line, fields, reason (null for a well-formed line)."""
    cleaned = clean_line(F.col("line"))
    fields = F.split(cleaned, ";", -1)
    f = [fields.getItem(i) for i in range(5)]
    date_ok = f[1].rlike(DATE_PATTERN) & F.try_to_date(f[1], "yyyy-MM-dd").isNotNull()
    reason = (F.when(cleaned == "", "blank")
              .when(F.size(fields) != 5, "field_count")
              .when(~f[0].rlike(STATION_PATTERN), "bad_station")
              .when(~date_ok, "bad_date")
              .when(~f[2].rlike(TIME_PATTERN), "bad_time")
              .when(~f[3].rlike(VALUE_PATTERN), "bad_value"))
    return lines.select("source", "line_no", "line", fields.alias("fields"), reason.alias("reason"))


def feed_of(source: Column) -> Column:
    """'temperature' for temperature-readings files, else 'precipitation'."""
    return F.when(source.startswith("temperature-readings"), "temperature").otherwise("precipitation")


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """source, line_no, feed, station, date, time, value, quality for well-formed lines."""
    ok = classify_lines(lines).where(F.col("reason").isNull())
    f = F.col("fields")
    return ok.select(
        "source", "line_no", feed_of(F.col("source")).alias("feed"),
        f.getItem(0).alias("station"),
        F.to_date(f.getItem(1), "yyyy-MM-dd").alias("date"),
        f.getItem(2).alias("time"),
        f.getItem(3).cast("double").alias("value"),
        F.when(f.getItem(4) != "", f.getItem(4)).alias("quality"))


def reading_line_rejects(lines: DataFrame) -> DataFrame:
    """source, line_no, line, reason for every line that is not well formed."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("source", "line_no", "line", "reason"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line once, parsed or rejected: status ('ok' or 'rejected'), source,
    line_no, feed, the typed fields (null when rejected), and for rejected lines
    the original text and the reason.

    One pass over the raw lines yields both the readings and the quarantine.
    """
    c = classify_lines(lines)
    f = F.col("fields")
    ok = F.col("reason").isNull()

    def parsed(col: Column) -> Column:
        return F.when(ok, col)

    return c.select(
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        "source", "line_no", feed_of(F.col("source")).alias("feed"),
        parsed(f.getItem(0)).alias("station"),
        parsed(F.to_date(f.getItem(1), "yyyy-MM-dd")).alias("date"),
        parsed(f.getItem(2)).alias("time"),
        parsed(f.getItem(3).cast("double")).alias("value"),
        parsed(F.when(f.getItem(4) != "", f.getItem(4))).alias("quality"),
        F.when(~ok, F.col("line")).alias("line"),
        "reason")
