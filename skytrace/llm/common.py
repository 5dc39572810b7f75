"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, run_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as compressed columns to a new folder of ``job`` on shared storage, and read from there."""
    at = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def numbered(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """``df`` with ``number``, the place of each row from 0 in the order of the columns ``order``.

    The rows are sorted by range over all tasks and stored. Only the number of
    rows in each part meets in one task.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranges.withColumn("in_part", F.monotonically_increasing_id()), job)
    part = F.shiftright("in_part", 33).alias("part")
    parts = rows.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows") - F.shiftleft("part", 33)
    shifts = F.broadcast(parts.select("part", before.alias("shift")))
    return rows.join(shifts, F.shiftright("in_part", 33) == F.col("part")).select(
        *[rows[c] for c in df.columns], (F.col("in_part") + F.col("shift")).alias("number")
    )


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and text columns, named ``doc_id`` and ``text``, so that other columns cannot clash."""
    return docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))


def sha256_text(column: Column) -> Column:
    """Lowercase hex SHA-256 of a string column."""
    return F.sha2(column, 256)
