"""Tables in and between the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import run_folder

#: The column that holds a document's number between steps.
ROW = "_keyflow_row"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Used where several later steps need the same rows: they are computed once,
    and a lost executor costs a reread, not a recomputation. The shuffle files
    of the write go when it is done, as nothing reads them again.
    """
    spark = df.sparkSession
    folder, before = run_folder(spark, job), spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number that is written with it, for operators that read it more than once.

    Numbers given while reading depend on how Spark deals files to tasks, which
    changes when executors come or go.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``numbered`` documents other than those whose number is in ``rows`` (``row``), with their own columns."""
    return docs.join(rows.select(F.col("row").alias(ROW)), ROW, "left_anti").drop(ROW)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, whatever other columns there are; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def texts_by_row(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_and_text`` with ``row``: the number that ``numbered`` gave, or else one that holds for a single pass."""
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row.alias("row"))
    return own.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "row")
