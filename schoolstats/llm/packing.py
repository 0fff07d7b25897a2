"""Pack token sequences by a grouping genetic algorithm.

Documents become token pieces that fit a training sequence. Pieces are dealt into
blocks of bounded size; several islands evolve a packing of each block. A child
takes whole well-filled sequences from one parent, drops the other parent's
sequences that hold the same pieces, and best-fits the pieces left over. The
islands then swap their best packings and evolve once more; the best one stays.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstats.llm.words import Memo
from schoolstats.session import checkpoint_dir

CAPACITY = 1024
END_OF_DOCUMENT = 2
# One token wherever a text spells it out; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"
BLOCK_PIECES = 8192
ISLANDS = 2
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class TokenIds:
    """Byte-pair ids of texts. A word after a space is split the same way
    wherever it stands, so its ids are remembered."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=table,
                                     special_tokens={END_OF_TEXT: len(table)})
        self._encode = lambda text: array("I", encoding.encode(text, allowed_special="all")).tobytes()
        self._after_space = Memo(lambda word: self._encode(" " + word))

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit numbers, one after the other."""
        if "  " in text or END_OF_TEXT in text:
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._after_space.__getitem__, rest))


def cut_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document, at most ``capacity`` tokens each.

    A document is its ids and an end mark. Only longer ones are cut; the first
    piece takes what full pieces leave over. Null and empty texts are an end
    mark. Rows: doc_id, piece, start, length, ids_crc32 (of 32-bit
    little-endian ids).
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TokenIds(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part)))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]],
             capacity: int) -> list[list[int]]:
    """Put each item where it leaves the least room, else into a new bin. Bins
    are found by free room: bit f of ``rooms`` says that some bin has f left."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for one in bins:
        room = capacity - sum(map(lengths.__getitem__, one))
        by_room[room].append(one)
        rooms |= 1 << room
    for item in items:
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            one = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, one = capacity, []
            bins.append(one)
        one.append(item)
        by_room[room - length].append(one)
        rooms |= 1 << (room - length)
    return bins


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then unequal filling, which leaves room to use."""
    return -len(bins), sum(sum(map(lengths.__getitem__, b)) ** 2 for b in bins)


def _child(mother: list[list[int]], father: list[list[int]], lengths: list[int], capacity: int,
           rng: np.random.Generator) -> list[list[int]]:
    """Inject a share of the father's fullest bins into the mother."""
    fills = np.array([sum(map(lengths.__getitem__, b)) for b in father])
    full = np.flatnonzero(fills >= np.quantile(fills, 0.5))
    chosen = rng.choice(full, max(len(full) // 3, 1), replace=False)
    bins = [list(father[i]) for i in chosen]
    taken = {item for one in bins for item in one}
    displaced = []
    for one in mother:
        if taken.isdisjoint(one):
            bins.append(list(one))
        else:
            displaced += [item for item in one if item not in taken]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    return best_fit(displaced, lengths, bins, capacity)


def evolve(lengths: list[int], packings: list[list[list[int]]], capacity: int, seed: int,
           size: int = 4, children: int = 12) -> list[list[int]]:
    """Best packing found from the given ones. Ends early at the least number
    of bins that the total length allows."""
    rng = np.random.default_rng(seed)
    least = ceil(sum(lengths) / capacity)
    people = list(packings)
    sizes = np.array(lengths)
    while len(people) < size and (not people or min(map(len, people)) > least):
        # The first order is plain decreasing length; the others are shaken.
        shake = rng.uniform(-0.1, 0.1, len(lengths)) * capacity * bool(people)
        people.append(best_fit(np.argsort(-(sizes + shake), kind="stable").tolist(), lengths, [],
                               capacity))
    people.sort(key=lambda p: _fitness(p, lengths), reverse=True)
    for _ in range(children):
        if len(people[0]) <= least or len(people) < 2:
            break
        mother, father = rng.choice(len(people), 2, replace=False)
        people.append(_child(people[mother], people[father], lengths, capacity, rng))
        people.sort(key=lambda p: _fitness(p, lengths), reverse=True)
        people.pop()
    return people[0]


def _island(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """One island's turn. Its rows hold every piece of the block once per
        packing it starts from; at first there is none."""
        rows = rows.sort_values(["origin", "item"], ignore_index=True)
        count = rows["item"].nunique()
        one = rows.iloc[:count].copy()
        packings = []
        for start in range(0, len(rows), count):
            bins: dict[int, list[int]] = {}
            for item, number in enumerate(rows["bin"].iloc[start:start + count].tolist()):
                bins.setdefault(number, []).append(item)
            if -1 not in bins:
                packings.append(list(bins.values()))
        lengths = one["length"].tolist()
        seed = int(one["block"].iat[0]) * 1000 + int(one["island"].iat[0]) * 10 + len(packings)
        number, offset = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
        for k, members in enumerate(evolve(lengths, packings, capacity, seed)):
            place = 0
            for item in members:
                number[item], offset[item] = k, place
                place += lengths[item]
        return one.assign(bin=number, offset=offset)

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES,
                islands: int = ISLANDS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (with a ``length`` from 1 to
    ``capacity``), so that no sequence holds more than ``capacity`` tokens.

    Full pieces are sequences of their own. Each block wastes at most part of its
    last sequence, so blocks cost little. No rows give no rows.
    """
    checkpoint_dir(pieces.sparkSession)
    # Once stored, the rows keep their numbers whatever is computed again.
    marked = pieces.checkpoint().withColumn("item", F.monotonically_increasing_id())
    full = marked.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = marked.where(F.col("length") < capacity)
    blocks = max(ceil(short.count() / block_pieces), 1)
    schema = "block long, island int, origin int, item long, length long, bin long, offset long"
    dealt = short.select(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"),
        F.explode(F.array(*[F.lit(i) for i in range(islands)])).alias("island"),
        F.lit(0).alias("origin"), "item", "length", F.lit(-1).cast("long").alias("bin"),
        F.lit(0).cast("long").alias("offset"))
    first = dealt.groupBy("block", "island").applyInPandas(_island(capacity), schema).checkpoint()
    guests = first.withColumn("island", F.pmod(F.col("island") + 1, F.lit(islands)).cast("int")
                              ).withColumn("origin", F.lit(1))
    second = (first.unionByName(guests).groupBy("block", "island")
              .applyInPandas(_island(capacity), schema).checkpoint())
    winners = (second.groupBy("block", "island").agg(F.max("bin").alias("bins"))
               .groupBy("block").agg(F.min_by("island", F.struct("bins", "island")).alias("island")))
    placed = second.join(winners, ["block", "island"]).select(
        "item", (F.shiftleft("block", 32) + F.col("bin")).alias("sequence_id"), "offset")
    return full.unionByName(short.join(placed, "item").select(
        *pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into training sequences. Rows: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset; every input row is packed, repeated
    ones too. Other columns are left out."""
    return pack_pieces(cut_pieces(docs, ranks_file, capacity), capacity)
