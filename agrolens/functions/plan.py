"""Plan helpers: lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder below the session's checkpoint folder
    (shared storage on a cluster) and continue from that table.

    Later stages read the files instead of re-running the plan, and a lost executor only
    costs the tasks of the current stage. Unlike ``DataFrame.checkpoint``, the plan runs
    once, and the table keeps its columnar layout.
    """
    from agrolens.session import new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
