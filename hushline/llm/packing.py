"""Pack tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths, one number per possible length, decides the packing. The linear
program over all configurations (sets of lengths that fit a sequence) is solved by multiplicative
weights: a knapsack finds the configurations worth most at the present prices, and the price of a length
falls exponentially with the share of its pieces that is covered. At first a length is priced by its
tokens, so every configuration is full; prices move on only while more sequences are used than they
prove to be needed. Amounts are rounded down, and the rest goes into full sequences and then where it
fits best. The result is a short list of runs, each placing many equal pieces at once, so its size
depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hushline.llm.graph import saved
from hushline.llm.segments import BytePairs

END = 0
#: How fast a covered length loses weight.
COVERED = 1e-4
#: Share of a length covered in one round at most, and how fast a covered length loses value.
STEP, FALL = 1 / 32, 15.0
#: Rounds of the linear program at most; what isn't covered by then is filled in after it.
ROUNDS = 400
#: How far from the best a configuration may be, and from the lower bound the number of sequences.
NEAR, GAP = 0.005, 0.001
#: What a piece costs, so that of equally full sequences the one with fewer, longer pieces wins.
PIECE = 0.05


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes) -> BytePairs:
    return BytePairs(vocabulary)


def pieces(docs: DataFrame, vocabulary: bytes, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``length`` of every document, whose last token is ``END``.

    ``vocabulary`` is the JSON file of a byte-level BPE, whose added tokens are found in texts. Only
    longer documents are cut; the first piece takes what is over. A null text is empty. Rows have
    doc_id, piece, start, length, ids_crc32 and on request ids, beside ``task`` and ``nth``, which
    number the pieces of each length.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * with_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(held.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64).tolist()
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encoding.encode(text or ""), END], "<u4")
                    cuts = range(len(ids) % length or length, len(ids) + 1, length)
                    start = 0
                    for piece, end in enumerate(cuts):
                        size = end - start
                        own = ids[start:end].tobytes()
                        rows.append((doc_id, piece, start, size, zlib.crc32(own), task, seen[size], own)[: len(names)])
                        seen[size] += 1
                        start = end
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if n in ("piece", "task") else pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema + ", ids binary" * with_ids)


def _knapsack(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each room, the largest total weight in it and the length to put there first; 0 for none.

    ``weights[i]`` belongs to length i; lengths of no weight are not used.
    """
    lengths = np.flatnonzero(weights)
    best, last = np.zeros(len(weights)), np.zeros(len(weights), np.int64)
    values = weights[lengths]
    for room in range(int(lengths[0]), len(weights)):
        fit = np.searchsorted(lengths, room, "right")
        total = best[room - lengths[:fit]] + values[:fit]
        k = int(total.argmax())
        best[room], last[room] = total[k], lengths[k]
    return best, last


def configurations(counts: np.ndarray, rounds: int = 24) -> list[tuple[list[int], int]]:
    """(lengths, times) of full sequences that hold most of ``counts[i]`` pieces of each length i.

    Each round solves the knapsack once under the present weights and takes, from the longest
    length to the shortest, the heaviest configuration with that length for a share of what is
    left. A length weighs what it fills, times a factor that shrinks as it gets covered. Fractions
    are rounded down, so no length is ever taken more often than it occurs.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    found = []
    for _ in range(rounds):
        if not left.any():
            break
        covered = 1 - left / np.maximum(counts, 1)
        _, last = _knapsack(np.where(left > 0, np.arange(capacity + 1) * np.exp(-COVERED * covered) - PIECE, 0))
        for length in np.flatnonzero(left)[::-1].tolist():
            chosen = [length, *_filled(last, capacity - length)]
            if sum(chosen) < capacity:  # only full sequences; the rest is placed by best fit
                continue
            copies: dict[int, int] = {}
            for x in chosen:
                copies[x] = copies.get(x, 0) + 1
            most = min(int(left[x]) // n for x, n in copies.items())
            times = most // 4
            if times:
                for x, n in copies.items():
                    left[x] -= n * times
                found.append((chosen, times))
    return found


def _filled(last: np.ndarray, room: int) -> list[int]:
    """The lengths that ``_knapsack`` puts into a room."""
    chosen = []
    while last[room]:
        chosen.append(int(last[room]))
        room -= chosen[-1]
    return chosen


def program(counts: np.ndarray) -> tuple[dict[tuple[int, ...], float], int]:
    """Amounts of configurations that cover all pieces, and how many sequences the prices prove to be needed.

    In each round all configurations near the best one are used, each so much that no length is
    covered by more than ``STEP``. A covered length is worth nothing more.
    """
    capacity = len(counts) - 1
    lengths, pieces = np.arange(capacity + 1), np.maximum(counts, 1).astype(float)
    covered, amounts, needed = np.where(counts > 0, 0.0, 1.0), defaultdict(float), 0.0
    for _ in range(ROUNDS):
        if (covered >= 1).all():
            break
        worth = np.where(covered < 1, lengths * np.exp(-FALL * covered), 0)
        best, last = _knapsack(worth)
        needed = max(needed, float(counts @ worth / best[-1]))
        near = np.flatnonzero((covered < 1) & (worth + best[::-1] >= (1 - NEAR) * best[-1]))
        chosen = [Counter((int(x), *_filled(last, capacity - int(x)))) for x in near]
        together = np.zeros(capacity + 1)
        for x in chosen:
            together[list(x)] += list(x.values())
        for x in chosen:
            own = list(x)
            amount = STEP * float((pieces[own] / together[own]).min())
            amounts[tuple(sorted(x.elements()))] += amount
            covered[own] += amount * np.array(list(x.values())) / pieces[own]
    return amounts, int(np.ceil(needed - 1e-6))


def layout(counts: np.ndarray, rounds: int = 24) -> np.ndarray:
    """Where ``counts[i]`` pieces of each length i go, as runs sorted by length and first.

    A run (length, first, count, sequence, offset) places the pieces ``first`` to ``first + count``
    of a length at ``offset`` in as many consecutive sequences from ``sequence`` on.
    """
    counts = counts.astype(np.int64)
    runs, used = _placed(counts, configurations(counts, rounds))
    needed = -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    if used > (1 + GAP) * needed + 1:
        amounts, _ = program(counts)
        left, chosen = counts.copy(), []
        for lengths, amount in sorted(amounts.items(), key=lambda x: -x[1]):
            own = Counter(lengths)
            times = min(int(amount), *(int(left[x]) // n for x, n in own.items()))
            if times:
                left[list(own)] -= times * np.array(list(own.values()))
                chosen.append((list(lengths), times))
        other, n = _placed(counts, chosen + configurations(left, rounds))
        if n < used:
            runs = other
    return runs


def _placed(counts: np.ndarray, chosen_times: list[tuple[list[int], int]]) -> tuple[np.ndarray, int]:
    """The runs of given configurations and of the rest by best fit, and the number of sequences."""
    capacity = len(counts) - 1
    used, runs, sequence = np.zeros_like(counts), [], 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, int(used[length]), count, first, offset))
        used[length] += count

    for chosen, times in chosen_times:
        count, offset = times, 0
        for length in chosen:
            put(length, count, sequence, offset)
            offset += length
        if offset < capacity and count:
            free[capacity - offset].append((sequence, count))
        sequence += count
    rooms = np.zeros(capacity + 1, bool)
    rooms[[room for room, x in free.items() if x]] = True
    for length in range(capacity, 0, -1):
        while (left := int(counts[length] - used[length])) > 0:
            room = length + int(rooms[length:].argmax())
            if rooms[room]:
                first, count = free[room].pop()
                if count > left:
                    free[room].append((first + left, count - left))
                    count = left
                rooms[room] = bool(free[room])
            else:
                room, first, count = capacity, sequence, -(-left // (capacity // length))
                sequence += count
            put(length, count, first, capacity - room)
            if room > length:
                free[room - length].append((first, count))
                rooms[room - length] = True
    out = np.array(runs, np.int64).reshape(-1, 5)
    out = out[out[:, 2] > 0]
    return out[np.lexsort((out[:, 1], out[:, 0]))], sequence


def pack(found: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``pieces``."""
    found = saved(found)
    sizes = found.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    held = found.sparkSession.sparkContext.broadcast(layout(counts))
    before = sizes.selectExpr("task", "length", "coalesce(sum(n) over (partition by length order by task rows between unbounded preceding and 1 preceding), 0) as before")
    rows = found.join(before, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before")).drop("task", "before")
    names = rows.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "sequence_id long, offset long"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = held.value
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            nth = batch.column("nth").to_numpy()
            run = runs[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + nth, "right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(run[:, 3] + nth - run[:, 1]), pa.array(run[:, 4])], names=[*names, "sequence_id", "offset"])

    return rows.mapInArrow(place, schema).drop("nth")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed pieces with their ids: the training sequences themselves."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
