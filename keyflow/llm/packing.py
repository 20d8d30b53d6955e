"""Packing tokenised documents into as few training sequences as possible.

A grouping genetic algorithm searches for packings. A crossover takes
well-filled sequences of one parent whole, removes their documents from the
other, and puts the documents it has displaced where they fit best. The pieces
are dealt to regions of bounded size. Each region evolves on several islands,
one task each, and between two eras each island's best packing migrates to the next.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.subwords import subword_ids
from keyflow.llm.tables import id_and_text, stored

LENGTH = 2048
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' ids with ``end_id`` after each, cut into pieces of ``length`` where longer.

    Only a first piece may be shorter. A null or empty text is the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = subword_ids(definition), np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([tokenizer.ids(text.as_py()), end])
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs, id_col, text_col).mapInArrow(cut, PIECES_SCHEMA)


class Packing:
    """Documents in bins; bins are found by the room they have left."""

    def __init__(self, capacity: int, bins: list[list[int]] = (), fills: list[int] = ()):
        self.capacity, self.bins, self.fills = capacity, list(bins), list(fills)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin has room r
        for k, fill in enumerate(self.fills):
            self._open(k, capacity - fill)

    def _open(self, k: int, room: int) -> None:
        self.by_room[room].append(k)
        self.rooms |= 1 << room

    def best_fit(self, items: list[int], sizes: list[int]) -> None:
        """Put each item where it leaves the least room; an item that fits nowhere gets a new bin."""
        for item in items:
            size = sizes[item]
            fitting = self.rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                k = self.by_room[room].pop()
                if not self.by_room[room]:
                    self.rooms ^= 1 << room
                self.bins[k] = [*self.bins[k], item]
            else:
                k, room = len(self.bins), self.capacity
                self.bins.append([item])
                self.fills.append(0)
            self.fills[k] += size
            self._open(k, room - size)

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better, then fuller ones."""
        return -len(self.bins), sum(fill * fill for fill in self.fills)


def crossover(mother: Packing, father: Packing, sizes: list[int], chance: random.Random) -> Packing:
    """A packing with some of the father's fullest bins and what they leave of the mother's."""
    order = sorted(range(len(father.bins)), key=father.fills.__getitem__, reverse=True)[:len(father.bins) // 2 + 1]
    gifts = chance.sample(order, max(1, len(order) // 8))
    taken = {item for k in gifts for item in father.bins[k]}
    bins, fills = [father.bins[k] for k in gifts], [father.fills[k] for k in gifts]
    displaced = []
    for items, fill in zip(mother.bins, mother.fills):
        if taken.isdisjoint(items):
            bins.append(items)
            fills.append(fill)
        else:
            displaced += [item for item in items if item not in taken]
    # The emptiest bins are dissolved too, or no bin could ever vanish.
    for k in sorted(range(len(gifts), len(bins)), key=fills.__getitem__)[:2][::-1]:
        displaced += bins[k]
        bins[k], fills[k] = [], 0
    left = [k for k, fill in enumerate(fills) if fill]
    child = Packing(mother.capacity, [bins[k] for k in left], [fills[k] for k in left])
    child.best_fit(sorted(displaced, key=sizes.__getitem__, reverse=True), sizes)
    return child


def evolve(sizes: list[int], capacity: int, seed: int, migrant: list[list[int]] | None = None,
           population: int = 4, generations: int = 12) -> Packing:
    """The best packing found; the search ends early at the smallest number of bins that could hold all."""
    chance = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    people = [] if migrant is None else [Packing(capacity, migrant, [sum(sizes[i] for i in b) for b in migrant])]
    while len(people) < population:
        # Sizes are blurred a little more for each packing, so that parents differ.
        blur = 0.02 * len(people) * capacity if people else 0
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] - blur * chance.random())
        people.append(Packing(capacity))
        people[-1].best_fit(order, sizes)
        if len(people[-1].bins) == fewest:
            return people[-1]
    for _ in range(generations):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].bins) == fewest:
            break
        people[-1] = crossover(people[0], people[chance.randrange(1, population - 1)], sizes, chance)
        people[-2] = crossover(people[chance.randrange(1, population - 1)], people[0], sizes, chance)
    return max(people, key=Packing.fitness)


def _island(capacity: int):
    def live(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id"], ascending=[False, True], ignore_index=True)
        migrant = None
        if "bin" in rows:
            migrant = [list(items) for items in rows.groupby("bin").indices.values()]
        region, island = int(rows["region"][0]), int(rows["island"][0])
        best = evolve(rows["length"].tolist(), capacity, hash((region, island, migrant is None)), migrant)
        places, offsets = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, items in enumerate(best.bins):
            places[items] = k
            offsets[items] = np.cumsum([0, *rows["length"].to_numpy()[items][:-1]])
        return rows[["region", "island", "id", "length"]].assign(bin=places, offset=offsets)
    return live


def pack(pieces: DataFrame, length: int = LENGTH, region_size: int = 4096, islands: int = 2, eras: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence is longer than ``length``.

    A piece of full length is a sequence. The others are packed in regions of
    about ``region_size`` pieces, so each region may leave one sequence part empty.
    """
    pieces = stored(pieces.withColumn("id", F.monotonically_increasing_id()), "packing")
    loose = pieces.where(F.col("length") < length)
    regions = max(1, round(loose.count() / region_size))
    result = "region long, island long, id long, length long, bin long, offset long"
    packed = loose.select(F.pmod(F.xxhash64("id"), F.lit(regions)).alias("region"), F.explode(
        F.expr(f"sequence(0L, {islands - 1}L)")).alias("island"), "id", "length")
    for era in range(eras):
        if era:
            packed = packed.withColumn("island", (F.col("island") + 1) % islands)
        packed = stored(packed.groupBy("region", "island").applyInPandas(_island(length), result), "packing")
    best = (packed.groupBy("region", "island").agg(F.max("bin").alias("last"))
            .groupBy("region").agg(F.min(F.struct("last", "island")).alias("best")).select("region", "best.island"))
    places = packed.join(best, ["region", "island"]).select(
        "id", (F.col("region") * (1 << 31) + F.col("bin")).alias("sequence_id"), "offset")
    return pieces.join(places, "id", "left").select(
        *(c for c in pieces.columns if c != "id"), F.coalesce("sequence_id", -1 - F.col("id")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
