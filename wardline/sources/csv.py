"""CSV exports of the hourly feed, read with the declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.schema import ICU_HOURS_SCHEMA

CORRUPT = "_corrupt_record"


@dataclass
class CsvScan:
    """Rows read from a CSV export, and the lines of it that did not parse."""

    rows: DataFrame
    checked: DataFrame

    def malformed(self) -> DataFrame:
        """The raw text of every malformed line.

        A line is only known to be malformed where its fields are parsed, so
        this keeps all columns in the scan by a comparison that always holds.
        """
        parsed = F.xxhash64(*self.rows.columns) >= F.lit(-(1 << 63))
        return self.checked.where(F.col(CORRUPT).isNotNull() & parsed).select(F.col(CORRUPT).alias("line"))

    def bad_records(self) -> int:
        return self.malformed().count()


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = ICU_HOURS_SCHEMA) -> CsvScan:
    """Read a headered, comma-separated UTF-8 export into ``schema`` (never inferred).

    Header names must equal the schema's, case-sensitively. A field that does
    not parse sets its column to NULL and keeps the raw line in the corrupt
    record column, so columns never shift; ``malformed`` returns such lines.
    NaN stays NaN and the feed's missing code stays as given: normalising
    them is the cleaning step's job.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    checked = (spark.read.schema(with_corrupt)
               .option("header", True).option("enforceSchema", False)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
               .option("encoding", "UTF-8").option("nanValue", "NaN").option("nullValue", "")
               .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
               .csv(path))
    return CsvScan(rows=checked.drop(CORRUPT), checked=checked)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a frame as a headered CSV export (empty field for NULL, ISO timestamps)."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))
