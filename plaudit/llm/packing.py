"""Best-fit packing of tokenized documents into training sequences.

Only the histogram of piece lengths decides the packing, and it has at most as many bins as
a sequence has tokens, so it is solved centrally however large the corpus is:

1. The configuration linear program asks how often to use each way of filling a sequence
   without a gap, so that as many tokens as possible are placed. Multiplicative weights solve
   it: the price of a length falls as its pieces are used up, and a knapsack by dynamic
   programming finds, for every length, the configuration worth most under the current prices.
2. The amounts are rounded to whole numbers, and what is left is packed best fit, longest first.
3. Each piece gets a number among the pieces of its length, and from it its place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.words import chunks

#: Share of each length's pieces that the rounded program may use; the rest fills the gaps of those that it leaves.
KEPT = 0.9
#: The program is solved when it places this share of the tokens.
PLACED = 0.95

#: Pieces of one length are numbered in groups of about this size.
GROUP_ROWS = 100_000


def cut_into_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of each document's tokens.

    A document is the ids of `text` and then `end_id`, so a null or empty text is one token.
    Only documents longer than `size` are cut, the last piece may be shorter. ids_crc32 is
    over the ids as little-endian unsigned 32-bit numbers. `tokenizer` is a file that every
    executor has.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        encode = column_tokenizer(tokenizer).encode
        for batch in chunks(batches):
            ids, bounds = encode(batch.column("text"), end_id)
            lengths = np.diff(bounds)
            many = -(-lengths // size)
            owner = np.repeat(np.arange(len(many)), many)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            start = piece * size
            length = np.minimum(size, lengths[owner] - start)
            data, first = memoryview(ids.astype("<u4", copy=False)).cast("B"), bounds[owner] + start
            sums = [crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


_TOKENIZERS: dict = {}


def column_tokenizer(path: str):
    """The task's tokenizer; a Python worker that runs several tasks keeps the words it knows."""
    from plaudit.llm.tokens import ColumnTokenizer

    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = ColumnTokenizer(path)
    return _TOKENIZERS[path]


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """`pieces` with sequence_id and offset, so that each sequence holds at most `size` tokens without gaps.

    Needs doc_id, piece and a length from 1 to `size`. The result depends on the pieces
    alone, not on how they are partitioned. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(solve(histogram, size)))
    groups = max(1, sum(histogram.values()) // GROUP_ROWS)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = grouped.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")))
    ranked = numbered.join(sizes, ["length", "_group"]).select(*pieces.columns, (F.col("_before") + F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, each, base, step = slots.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("sequence_id").to_numpy()
            at = np.searchsorted(keys, (length << 40) + rank, "right") - 1
            sequence, inside = np.divmod(rank - first[at], each[at])
            new = {"sequence_id": pa.array(base[at] + sequence), "offset": pa.array(step[at] + inside * length)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(k)) for k, n in enumerate(batch.schema.names)], batch.schema.names)

    return ranked.mapInArrow(place, ranked.schema)


def solve(histogram: dict[int, int], size: int, rounds: int = 400, rate: float = 1.0) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how often each is used; together they hold exactly the given number of pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    whole, left[size] = int(left[size]), 0
    packed = [((size,), whole)] if whole else []
    return packed + _rounded(_program(left, size, rounds, rate), left) + _best_fit(left, size)


def _program(pieces: np.ndarray, size: int, rounds: int, rate: float) -> Counter:
    """Fractional amounts of gapless configurations that together use no more than the pieces of each length.

    A configuration is kept as its sorted lengths in 16 or 32 bits each, as there are some hundred thousand.
    """
    lengths = np.flatnonzero(pieces)
    amounts: Counter = Counter()
    if not len(lengths):
        return amounts
    total = pieces[lengths].astype(float)
    left = total.copy()
    # One knapsack item stands for 1, 2, 4 or more pieces of a length, up to about twice as many as an average sequence has.
    most = np.minimum(size // lengths, np.ceil(2 * total * size / (total * lengths).sum()).astype(np.int64))
    item, times = np.array([(k, 1 << j) for k, n in enumerate(most.tolist()) for j in range(n.bit_length()) if lengths[k] << j <= size]).T
    for _ in range(rounds):
        if (left * lengths).sum() < (1 - PLACED) * (total * lengths).sum():
            break
        unused = left >= 1e-3 * total
        items = np.flatnonzero(unused[item])
        price = lengths * np.exp(-rate * (1 - left / total))
        taken, full = _knapsack(lengths[item[items]] * times[items], price[item[items]] * times[items], size)
        first = np.flatnonzero(unused & full[size - lengths])
        if not len(first):
            break
        # A configuration for every length: one piece of it and the best filling of the room beside it.
        room = size - lengths[first]
        row, column, count = [np.arange(len(first))], [first], [np.ones(len(first), np.int64)]
        for k in range(len(items) - 1, -1, -1):
            hit = np.flatnonzero(taken[k, room])
            if len(hit):
                i = items[k]
                room[hit] -= lengths[item[i]] * times[i]
                row.append(hit)
                column.append(np.full(len(hit), item[i]))
                count.append(np.full(len(hit), times[i]))
        row, column, count = np.concatenate(row), np.concatenate(column), np.concatenate(count)
        amount = left[first] * lengths[first] / size
        # Lengths that are asked for more pieces than are left slow down all configurations that hold them.
        asked = np.bincount(column, amount[row] * count, len(lengths)) / np.maximum(left, 1e-9)
        slowest = np.ones(len(first))
        np.maximum.at(slowest, row, asked[column])
        amount /= slowest
        left = np.maximum(left - np.bincount(column, amount[row] * count, len(lengths)), 0)
        order = np.lexsort((column, row))
        held = np.repeat(lengths[column[order]], count[order]).astype(_kind(size))
        bounds = (np.cumsum(np.bincount(row, count)).astype(np.int64) * held.itemsize).tolist()
        data = held.tobytes()
        for begin, end, n in zip([0, *bounds], bounds, amount.tolist(), strict=False):
            amounts[data[begin:end]] += n
    return amounts


def _kind(size: int) -> type:
    return np.uint16 if size < 1 << 16 else np.uint32


def _knapsack(weight: np.ndarray, value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the most valuable filling of each room takes each item, going back from the last one, and which rooms can be filled."""
    best = np.full(size + 1, -np.inf)
    best[0] = 0
    taken = np.zeros((len(weight), size + 1), bool)
    for k, (w, v) in enumerate(zip(weight.tolist(), value.tolist(), strict=True)):
        worth = best[:-w] + v
        taken[k, w:] = worth > best[w:]
        np.maximum(best[w:], worth, out=best[w:])
    return taken, best > -np.inf


def _rounded(amounts: Counter, left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole amounts; takes their pieces out of `left`. First all are rounded down, then as many as fit are used once more."""
    spare = left - np.floor((1 - KEPT) * left).astype(np.int64)
    before = spare.copy()
    spare = spare.tolist()
    used: Counter = Counter()
    ranked = sorted(amounts, key=amounts.get, reverse=True)
    for more in (False, True):
        for packed in ranked:
            wanted = 1 if more else int(KEPT * amounts[packed])
            if not wanted:
                break
            configuration = tuple(np.frombuffer(packed, _kind(len(left) - 1)).tolist())
            pieces = Counter(configuration).items()
            n = min(wanted, *(spare[k] // m for k, m in pieces))
            if n > 0:
                used[configuration] += n
                for k, m in pieces:
                    spare[k] -= m * n
    left -= before - np.array(spare)
    return list(used.items())


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the rest, longest first, each piece where it leaves the least room; equal sequences are handled together."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(len(left) - 1, 0, -1):
        n = int(left[length])
        while n:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                each = min(size // length, n)
                many = n // each
                by_room.setdefault(size - each * length, []).append(((length,) * each, many))
                n -= each * many
                continue
            configuration, many = by_room[room].pop()
            each = min(room // length, n)
            used = min(many, n // each)
            if many > used:
                by_room[room].append((configuration, many - used))
            elif not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - each * length, []).append((configuration + (length,) * each, used))
            n -= each * used
    return [x for group in by_room.values() for x in group]


def _slots(packed: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of piece numbers of one length: where the run begins, pieces per sequence, first sequence and offset."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for configuration, n in packed:
        offset = 0
        for length, each in sorted(Counter(configuration).items()):
            rows.append(((length << 40) + taken[length], taken[length], each, sequence, offset))
            taken[length] += each * n
            offset += each * length
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)
