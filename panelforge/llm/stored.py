"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from panelforge.session import fresh_folder
from panelforge.sources.folders import open_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result has a short plan and known size, is computed once, and outlives any
    executor. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`stored` whose tables are removed when the block ends.

    For steps that only lead to other stored tables; nothing that outlives the block may
    read them.
    """
    parent, made = fresh_folder(spark, "scratch"), []

    def keep(df: DataFrame, label: str) -> DataFrame:
        made.append(f"{parent}/{len(made)}-{label}")
        df.write.parquet(made[-1], compression="zstd")
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield keep
    finally:
        if made:
            files, path = open_folder(parent)
            files.delete_dir(path)


def numbered(df: DataFrame, group: str, order: list[str], name: str, rows_per_cell: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a repeatable order.

    A group may hold most of the table: its rows are dealt by hash into cells of about
    ``rows_per_cell`` rows, each cell is numbered by itself, and the counts of the cells
    before it are added. ``order`` must tell rows apart; ``df`` must be a stored table.
    """
    cells = max(1, df.count() // rows_per_cell)
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_cell")
        .agg(F.count("*").alias("_n"))
        .select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (
        dealt.withColumn("_at", inside)
        .join(starts, [group, "_cell"])
        .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_cell", "_at", "_start")
    )
