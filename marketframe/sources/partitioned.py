"""Stored tables in folders by one column, of which a load rewrites only the folders that it changes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stored_parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that the table at ``path`` has folders for, as text in order; none without a table."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}="))


def read_parts(spark: SparkSession, path: str, schema: StructType | str, column: str, values: Iterable[str]) -> DataFrame:
    """Only the given folders of the table at ``path``; no rows if none are given."""
    folders = [f"{path}/{column}={v}" for v in values]
    nothing = spark.createDataFrame([], schema)
    if not folders:
        return nothing
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*nothing.columns)


def replace_part(df: DataFrame, path: str, column: str, value: str) -> None:
    """Store ``df`` as the one folder with this value, in place of what it held; no other folder is touched."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def merge_parts(new: DataFrame, path: str, column: str, keys: Sequence[str], newest: str | None = None) -> list[str]:
    """Put ``new`` rows into the table at ``path``; returns the folders rewritten.

    A new row replaces the stored one with the same ``keys``, unless that has a later ``newest``; all
    other stored rows stay. Rows with equal keys must have the same ``column``. Only folders that get a
    row they don't hold yet are read in full and rewritten, so loading the same rows again changes no
    file. ``new`` is read several times and should be a written table.
    """
    spark = new.sparkSession
    keys = list(keys)
    given = {str(r[0]) for r in new.select(F.col(column).cast("string")).distinct().collect()}
    old = read_parts(spark, path, new.schema, column, [v for v in stored_parts(spark, path, column) if v in given])
    if newest:
        later = old.select(*keys, F.col(newest).alias("_stored"))
        new = new.join(later, keys, "left").where(F.col("_stored").isNull() | (F.col("_stored") <= F.col(newest))).drop("_stored")
    known = old.select(*(F.col(c).alias(f"_{c}") for c in old.columns))
    equal = F.lit(True)
    for c in new.columns:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
    changed = [r[0] for r in new.join(known, equal, "left_anti").select(F.col(column).cast("string")).distinct().collect()]
    if not changed:
        return []
    touched = F.col(column).cast("string").isin(changed)
    kept = old.where(touched).join(new.select(*keys), keys, "left_anti")
    merged = new.where(touched).unionByName(kept).hint("rebalance", column)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return sorted(changed)
