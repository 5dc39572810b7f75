"""Building blocks shared by the end-to-end plans over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.alerts import raise_alerts
from ..operators.parsing import parse_messages, summarizable_states
from ..operators.positions import position_log
from ..operators.traffic import country_summary, enrich_summary
from ..session import ensure_checkpoint_dir, run_folder
from ..sources.dimension import read_country_dimension
from ..sources.messages import read_message_log


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several later steps read, so the
    message log is parsed once. The copy survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parsed_log(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The message log of ``folder``, parsed."""
    return parse_messages(read_message_log(spark, folder), carry)


def log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute, per-country summary of the whole log read as one batch."""
    return country_summary(summarizable_states(parsed_log(spark, folder)))


def log_enriched_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched summary of the whole log read as one batch."""
    return enrich_summary(log_summary(spark, folder), read_country_dimension(spark, folder))


def log_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The position log of the whole log."""
    return position_log(parsed_log(spark, folder))


def log_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts of the whole log."""
    return raise_alerts(parsed_log(spark, folder))


class RunFolders:
    """Checkpoint and output folders of one run of a job, under the shared folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.root = run_folder(spark, job)
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"
