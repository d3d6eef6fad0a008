"""The wide daily-consumption export: one row per consumer, one text column per day.

The export is read with an all-text schema, because day cells hold junk as well
as numbers and the label may be numeric or a word. Cleaning happens on columns,
never by letting a reader guess types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schemas import CONSUMER_ID, LABEL, METADATA_COLUMNS


def _all_text(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def _check_columns(names: list[str], path: str) -> None:
    if CONSUMER_ID not in names or LABEL not in names:
        raise ValueError(f"{path}: the export needs '{CONSUMER_ID}' and '{LABEL}' columns")


def read_consumption(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet consumption export with a declared all-text schema.

    Column names come from the file footer; every column is then declared as
    STRING, so a file whose cells are not text fails at the scan.
    """
    names = spark.read.parquet(path).columns
    _check_columns(names, path)
    return spark.read.schema(_all_text(names)).parquet(path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed consumption CSV with every column as text; a missing file is an error."""
    names = spark.read.option("header", True).csv(path).columns
    _check_columns(names, path)
    return (spark.read.schema(_all_text(names)).option("header", True)
            .option("enforceSchema", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_wide_csv(df: DataFrame, path: str) -> None:
    """Write one row per series with a header and no index column.

    Missing cells are written as empty fields and read back as NULL; surrounding
    spaces are kept. An empty text cell is written quoted, but Spark's CSV
    reader returns it as NULL too; both are gaps in the export. Column order is
    kept as given.
    """
    out = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    # Text is written as is: no trimming, NULL as an empty field.
    (out.write.mode("errorifexists").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def quote(name: str) -> str:
    """A column name as a back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_array(names: list[str]):
    """``array(c1, c2, ...)`` over the named columns, built as one SQL expression.

    Wide exports have hundreds of day columns; one expression string is parsed
    once on the JVM instead of one call per column.
    """
    return F.expr("array(" + ", ".join(quote(n) for n in names) + ")")


def text_array(values: list[str]):
    """A literal ``array('a', 'b', ...)`` of strings, built as one SQL expression."""
    return F.expr("array(" + ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
                                        for v in values) + ")")


def day_columns(df: DataFrame) -> list[str]:
    """Every column that is not the consumer id, the label or the theft variant, in order."""
    return [c for c in df.columns if c not in METADATA_COLUMNS]


def conflict_flagged(raw: DataFrame) -> DataFrame:
    """One row per consumer number with ``conflict`` set when its rows differ.

    Exact copies of a row collapse to one consumer. The minimum and maximum of
    the whole row are taken per consumer in one aggregation, partially on the
    map side, so a consumer repeated many times never reaches one task whole.
    The columns of the row follow ``conflict`` in their original order.
    """
    others = [c for c in raw.columns if c != CONSUMER_ID]
    row = F.expr("struct(" + ", ".join(quote(c) for c in others) + ")")
    g = raw.groupBy(CONSUMER_ID).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return g.select(CONSUMER_ID, (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict"),
                    "_lo.*")


def distinct_consumers(raw: DataFrame) -> DataFrame:
    """Distinct export rows, dropping consumer numbers whose rows conflict."""
    return conflict_flagged(raw).filter(~F.col("conflict")).drop("conflict")


def distinct_labels(raw: DataFrame) -> DataFrame:
    """Number and raw label of the consumers that :func:`distinct_consumers` keeps.

    Rows are told apart by 128-bit digests, taken where they are read, so no day column is
    shuffled. NULLs are marked, since a digest would skip them.
    """
    others = column_array([c for c in raw.columns if c != CONSUMER_ID])
    marked = F.transform(others, lambda x: F.concat(F.lit("="), x))
    filled = F.transform(marked, lambda x: F.coalesce(x, F.lit("")))
    digest = F.struct(F.xxhash64(filled).alias("a"), F.xxhash64(F.lit(1), filled).alias("b"))
    rows = raw.select(CONSUMER_ID, LABEL, digest.alias("_digest"))
    g = rows.groupBy(CONSUMER_ID).agg(F.min("_digest").alias("_lo"), F.max("_digest").alias("_hi"), F.min(LABEL).alias(LABEL))
    return g.filter(F.col("_lo") == F.col("_hi")).select(CONSUMER_ID, LABEL)
