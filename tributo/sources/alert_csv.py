"""CSV exports of the flattened alerts and their summary, and the typed read-back.

Files are named ``compliance_alerts_YYYYMMDD`` and ``compliance_summary_YYYYMMDD`` after the
run date and are replaced by a rerun on the same day. Each export is a folder of part files
written in parallel, every part with the header line. The dialect: comma separated, fields
quoted only when they hold a comma, quote or line break, quotes doubled, NULL as an empty
field, booleans as ``True`` and ``False``, values never trimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from tributo.functions.columns import iso_instant
from tributo.sources.schemas import ALERT_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}


def run_stamp(as_of) -> str:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return d.strftime("%Y%m%d")


def alerts_path(out_dir: str, as_of) -> str:
    return f"{out_dir.rstrip('/')}/compliance_alerts_{run_stamp(as_of)}"


def summary_path(out_dir: str, as_of) -> str:
    return f"{out_dir.rstrip('/')}/compliance_summary_{run_stamp(as_of)}"


def plain_number(c):
    """A double in its shortest digits that read back unchanged, without an exponent.

    Spark writes an exponent below a thousandth and from ten million on; the decimal point moves there.
    """
    text = c.cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k) for k in (1, 2, 3, 4))
    rest, places = F.regexp_replace(rest, "^0$", ""), exponent.try_cast("int")
    whole = F.substring(F.concat(rest, F.repeat(F.lit("0"), places)), F.lit(1), places)
    after = F.substring(rest, places + 1, F.length(rest))
    large = F.concat(first, whole, F.lit("."), F.when(after == "", "0").otherwise(after))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), first, rest)
    return F.when(text.contains("E"), F.concat(sign, F.when(places < 0, small).otherwise(large))).otherwise(text)


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text the export writes: booleans as True/False, others as Spark text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, BooleanType):
            text = F.when(c, "True").when(~c, "False")
        elif isinstance(field.dataType, StringType):
            text = c
        elif isinstance(field.dataType, DoubleType):
            text = plain_number(c)
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def _write(df: DataFrame, path: str) -> str:
    as_csv_text(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def export_alerts_csv(alerts: DataFrame, out_dir: str, as_of) -> str:
    """Writes the fifteen alert columns in the extractor's order; returns the folder."""
    return _write(alerts.select(*ALERT_COLUMNS), alerts_path(out_dir, as_of))


def export_summary_csv(summary: DataFrame, out_dir: str, as_of) -> str:
    """Writes the one-row wide summary as a single part file; returns the folder."""
    return _write(summary.coalesce(1), summary_path(out_dir, as_of))


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """An export read back as text: one string column per field, empty fields as NULL."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Loads an alerts export as the typed alerts table used by dashboards."""
    text = read_csv_text(spark, path, ALERT_COLUMNS)
    flag = F.col("has_invoice_linked")
    typed = {
        "creation_date": iso_instant("creation_date"),
        "resolution_date": iso_instant("resolution_date"),
        "sla_hours": F.col("sla_hours").try_cast("int"),
        "monetary_exposure": F.col("monetary_exposure").try_cast("double"),
        "has_invoice_linked": F.when(flag == "True", True).when(flag == "False", False),
    }
    return text.select(*[typed.get(c, F.col(c)).alias(c) for c in ALERT_COLUMNS])
