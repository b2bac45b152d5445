"""Reading input tables, and tables written on the way.

A long job is cut where a result is used more than once: ``staged`` writes it as
Parquet under the shared checkpoint folder and reads it back.  Lost executors then
never force the work before that point to be repeated, and adaptive execution sees
plain scans whose joins it can split when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from hostlens.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def schema_with(df: DataFrame, **more: DataType) -> StructType:
    """The schema of ``df`` with further columns."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in more.items())])


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def maybe_in(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column,
             slots: int = 1 << 18, inside: bool = True) -> DataFrame:
    """Drop most rows of ``df`` whose key is not in ``wanted``, without a shuffle.

    Keys are hashed to ``slots`` slots; the set of used slots has at most that many
    rows, so it is safe to broadcast at any table size.  Some other rows stay (keys
    that share a slot), so an exact join must follow.
    """
    slot = "_slot"
    used = wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(slots)).alias(slot)).distinct()
    return (df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots)))
            .join(F.broadcast(used), slot, "left_semi" if inside else "left_anti").drop(slot))
