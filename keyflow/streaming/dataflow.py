"""Stream forms of side outputs and of running tournament standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.tournament import _points, checked_matches


def write_side_outputs(stream: DataFrame, tags: dict[str, Column], main_folder: str,
                       side_folders: dict[str, str], checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Forward the stream unchanged and write one side output per tag, from one pass.

    Each micro-batch is persisted once and written to the main folder and
    to every side folder, under its batch id, so a replayed batch replaces
    what its first attempt wrote.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{main_folder}/batch_id={batch_id}")
        for name, expr in tags.items():
            (batch.select(*batch.columns, expr.alias(name))
             .write.mode("overwrite").parquet(f"{side_folders[name]}/batch_id={batch_id}"))
        batch.unpersist()

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def standings_stream(logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Running points per tournament and player as result logs stream in.

    The log stream is joined with the static rosters (a stream-static join),
    scored with the batch rules, and summed per player with the sum kept in
    the state store; run it in ``update`` or ``complete`` mode.  Players who
    have not scored yet have no row; ``standings_with_roster`` fills them in.
    """
    checked = checked_matches(logs, rosters)
    return (checked.where("is_valid").select("tournament_id", _points(checked).alias("player"))
            .groupBy("tournament_id", "player").agg(F.count(F.lit(1)).alias("score")))


def standings_with_roster(points: DataFrame, rosters: DataFrame) -> DataFrame:
    """Every roster player with its points so far, 0 when it has none."""
    players = rosters.select("tournament_id", "player").distinct()
    return (players.join(points, ["tournament_id", "player"], "left")
            .select("tournament_id", "player", F.coalesce("score", F.lit(0)).cast("long").alias("score")))


def write_standings(points: DataFrame, folder: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Rewrite the standings table after every micro-batch (complete mode through ``foreachBatch``)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)

    w = (points.writeStream.outputMode("complete").foreachBatch(run)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
