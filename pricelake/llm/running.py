"""What the text operators share: session settings, shipped code, written tables."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session

# Texts are long, so Arrow batches hold few rows and the Python workers stay small.
BATCH_ROWS = 1000
_shipped: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings and send this package to the executors, once per application."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="pricelake-code-")) / "pricelake.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(package.rglob("*.py")):
                out.write(file, str(file.relative_to(package.parent)))
        spark.sparkContext.addPyFile(str(archive))
        _shipped.add(app)
    return spark


def stored(df: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then read files instead of repeating the work, and a lost
    executor costs nothing that was already written.
    """
    spark = df.sparkSession
    path = session.new_run_dir(spark, label)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, most: int) -> DataFrame:
    """Mark ``df`` for broadcast if its counted ``rows`` are at most ``most``; else Spark shuffles it."""
    return F.broadcast(df) if rows <= most else df
