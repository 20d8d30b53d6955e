"""A stored table with one row per key, of which a merge rewrites only the parts that it changes.

The table is a folder of Parquet files in parts: ``g=<merge>/part=<part>``. A merge
writes new files for the parts that its rows fall into and then, in one step, a
small list of the files that make up the table now. Readers follow the newest list,
so they never see half a merge, and other parts keep their files. A merge that was
stopped is done again under the same number; one that was finished is not.

Files that no newer list names are left for whoever looks after the folder to remove.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The folder that Spark writes rows without a part to.
NO_PART = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """``merge`` keeps, per key, the row with the greatest ``version`` columns; ``read`` gives the rows.

    With ``combine`` instead, rows of one key become one by these aggregates,
    given for every other column by name. Rows are dealt to ``parts`` parts by a hash of their key, or by the column
    expression ``part``, which must follow from the key (such as a window's day).

    With ``runs`` above 1, a merge doesn't rewrite its parts but adds a run of files
    to each, and readers put a key's rows together. Of every ``runs`` runs alike in
    size the last one takes up the others, so a row is rewritten seldom however many merges follow.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], version: list[str] | None = None,
                 parts: int = 32, part: Column | None = None, combine: dict[str, Column] | None = None,
                 runs: int = 1):
        self.spark, self.folder, self.keys, self.version, self.combine = spark, folder.rstrip("/"), keys, version, combine
        self.runs = runs
        self.part = (F.pmod(F.xxhash64(*keys), F.lit(parts)) if part is None else part).cast("string")
        path = self._path("lists")
        self.fs = path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def merges(self) -> list[int]:
        """The numbers of all finished merges, in order."""
        if not self.fs.exists(self._path("lists")):
            return []
        names = [status.getPath().getName() for status in self.fs.listStatus(self._path("lists"))]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith("."))

    def _listed(self, merge: int) -> dict:
        file = self.fs.open(self._path(f"lists/{merge:09d}.json"))
        try:
            listed = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()
        # A part stored without runs is named by its only folder.
        return listed | {"parts": {p: [[held, 0]] if isinstance(held, str) else held for p, held in listed["parts"].items()}}

    def _rows(self, listed: dict, runs: list[list]) -> DataFrame:
        schema = T.StructType.fromJson(listed["schema"])
        paths = [f"{self.folder}/{path}" for path, _ in runs]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _once(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        columns = rows.columns
        if self.combine:
            return rows.groupBy(*self.keys).agg(*(c.alias(name) for name, c in self.combine.items())).select(*columns)
        latest = F.max_by(F.struct(*(c for c in columns if c not in self.keys)), F.struct(*self.version))
        return rows.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*").select(*columns)

    def _next_run(self, held: list[list]) -> tuple[int, int]:
        """How many of a part's runs stay when one is added, which takes up the others, and the new run's level."""
        if self.runs == 1:
            return 0, 0
        stay, level, others = len(held), 0, self.runs - 1
        while stay >= others and held[stay - others][1] <= level:
            stay, level = stay - others, level + 1
        return stay, level

    def read(self, merge: int | None = None) -> DataFrame | None:
        """The table after merge number ``merge``, or after the last one; ``None`` before the first."""
        done = self.merges()
        if merge is None and not done:
            return None
        listed = self._listed(done[-1] if merge is None else merge)
        parts = [listed["parts"][p] for p in sorted(listed["parts"])]
        rows = self._rows(listed, [run for held in parts for run in held])
        return self._once(rows) if any(len(held) > 1 for held in parts) else rows

    def merge(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert or replace ``rows``; the same ``number`` (by default the next) is never applied twice."""
        done = self.merges()
        number = (done[-1] + 1 if done else 0) if number is None else number
        if number in done:
            return
        earlier = [n for n in done if n < number]
        listed = self._listed(earlier[-1]) if earlier else {"parts": {}}
        parts = dict(listed["parts"])
        new = {p: self._next_run(runs) for p, runs in parts.items()}
        # Only a merge that may take up earlier runs has to know its parts before it writes them, which costs a pass over the rows.
        if full := {p: stay for p, (stay, _) in new.items() if stay < len(parts[p])}:
            changed = {r[0] or NO_PART for r in rows.select(self.part).distinct().collect()} & full.keys()
            if old := [run for p in sorted(changed) for run in parts[p][full[p]:]]:
                rows = rows.unionByName(self._rows(listed, old))
            parts |= {p: parts[p][:full[p]] for p in changed}
        kept = self._once(rows)
        # Spark evens out the files: several for a large part, no more than one for a small one.
        (kept.withColumn("part", self.part).hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("part").parquet(f"{self.folder}/g={number}"))
        for p, folder in self._written(number).items():
            parts[p] = [*parts.get(p, []), [folder, new.get(p, (0, 0))[1]]]
        self._write_list(number, {"schema": kept.schema.jsonValue(), "parts": parts})

    def _written(self, number: int) -> dict[str, str]:
        """The parts that merge ``number`` has written, with their folders."""
        names = [status.getPath().getName() for status in self.fs.listStatus(self._path(f"g={number}"))]
        unescaped = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        return {unescaped(name.removeprefix("part=")): f"g={number}/{name}" for name in names if name.startswith("part=")}

    def _write_list(self, number: int, listed: dict) -> None:
        hidden = self._path(f"lists/.{number:09d}.json")
        file = self.fs.create(hidden, True)
        file.write(bytearray(json.dumps(listed).encode()))
        file.close()
        if not self.fs.rename(hidden, self._path(f"lists/{number:09d}.json")):
            raise OSError(f"merge {number} of {self.folder} could not be finished")
