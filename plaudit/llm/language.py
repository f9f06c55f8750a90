"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three symbols long. A symbol's probability
comes from the longest context known to the language; a symbol never seen there costs an
escape and is coded by the next shorter context, without the symbols already ruled out.
The statistics are frozen after training, so the code lengths of all runs seen and of all
escapes are worked out once. Each language keeps all of its own runs, however little text it
has beside others. A text gets the language that codes it in the fewest bits.

Symbols are bytes with ASCII letters in lower case, digits taken as one symbol and all
other ASCII characters as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.llm.words import chunks, text_bytes
from plaudit.session import bounded_broadcast

#: Space, one digit, 26 letters and 128 bytes of longer characters.
SYMBOLS = 156
_SYMBOL = np.array(
    [28 + b - 128 if b > 127 else 2 + (b | 32) - 97 if chr(b).isalpha() else int(chr(b).isdigit()) for b in range(256)],
    np.uint8,
)
UNKNOWN = "und"
#: Runs of four symbols in one part of the model, unless a single language has more.
PART_GRAMS = 2_000_000
#: Distinct texts learned of each language.
LANGUAGE_TEXTS = 20_000


@dataclass
class Level:
    """One language's contexts of one length. runs: each context with a symbol seen in it, and its bits; contexts, and the bits of an escape from each."""

    runs: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


@dataclass
class LanguageModel:
    """languages: the learned names, in order; parts: the levels of each, for a few languages at a time."""

    languages: list[str]
    parts: list[Broadcast]


def train(docs: DataFrame, part_grams: int = PART_GRAMS, texts: int = LANGUAGE_TEXTS) -> LanguageModel:
    """Learn from the columns `text` and `lang` of rows in which neither is null.

    Of a language with more than about `texts` distinct texts, a sample of that size is learned,
    chosen by hash, with all copies of a text; so what reaches the driver is bounded for each
    language. All runs of four symbols in the sample are kept. The model grows with
    the languages: parts of about `part_grams` runs are learned, and later used, one by one.
    """
    labelled = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    share = (F.lit(float(texts)) / F.approx_count_distinct(F.xxhash64("text"))).alias("share")
    shares = bounded_broadcast(labelled.groupBy("lang").agg(share).checkpoint())
    counts = (
        labelled.join(shares, "lang")
        .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
        .select("text", "lang")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    sizes = sorted(map(tuple, counts.groupBy("lang").count().collect()))
    groups, room = [], 0
    for lang, size in sizes:
        if size > room:
            groups.append([])
            room = part_grams
        groups[-1].append(lang)
        room -= size
    parts = []
    for group in groups:
        grams = counts.where(F.col("lang").isin(group)).select(F.array_position(F.lit(group), F.col("lang")).cast("int").alias("k"), "gram", "n").toArrow()
        which, codes, n = (grams[c].to_numpy() for c in ("k", "gram", "n"))
        levels = [_learn(codes[which == k], n[which == k]) for k in range(1, len(group) + 1)]
        parts.append(docs.sparkSession.sparkContext.broadcast(levels))
    return LanguageModel([lang for lang, _ in sizes], parts)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred, score and bits, from `text` alone.

    lang_pred is `und` for a text that is null, has no letter, or if nothing was learned;
    score is the chosen language's probability, 0 to 1, if all were equally likely before;
    bits is the mean code length of a symbol, null for `und`. Ties go to the first name in
    order. Input columns with the names of the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "bits")
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits", T.DoubleType())]
    predict = _predictor(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from chunks([pa.RecordBatch.from_arrays([*batch.columns, *predict(batch)], [*batch.schema.names, "lang_pred", "score", "bits"])])

    return docs.mapInArrow(identify, T.StructType([*docs.schema.fields, *fields]))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` without texts that have no language or that no learned language codes better than equal chances would."""
    predict = _predictor(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = predict(batch)[2]
            yield from chunks([batch.filter(pc.fill_null(pc.less(bits, float(np.log2(SYMBOLS))), False))])

    return docs.mapInArrow(keep, docs.schema)


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol, the code of the three before it (spaces before a text's start), and where texts begin."""
    data, bounds = text_bytes(column)
    symbols = _SYMBOL[data]
    before = np.zeros(len(data), np.int32)
    for back in (3, 2, 1):
        shifted = np.zeros(len(data) + 3, np.uint8)
        shifted[back : back + len(data)] = symbols
        for k in range(back):
            shifted[np.minimum(bounds[:-1] + k, len(data))] = 0
        before = before * SYMBOLS + shifted[: len(data)]
    return symbols, before, bounds


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's runs of four symbols, added up over the task."""
    total: dict[str, list] = {}

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)

    for batch in chunks(batches):
        symbols, before, bounds = _contexts(batch.column("text"))
        grams = before.astype(np.int64) * SYMBOLS + symbols
        langs = batch.column("lang").dictionary_encode()
        owner = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            parts = total.setdefault(lang, [])
            parts.append(np.unique(grams[owner == k], return_counts=True))
            if len(parts) > 16:
                parts[:] = [merged(parts)]
    for lang, parts in total.items():
        grams, n = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def _learn(grams: np.ndarray, n: np.ndarray) -> list[Level]:
    """Resolve all escapes of one language: of n counts with d distinct symbols, d / (n + d) is left for the escape."""
    levels: list[Level] = []
    shorter, shorter_odds = np.zeros(1, np.int64), np.full(1, 1 / SYMBOLS)
    for order in range(4):
        runs, at = np.unique(grams % SYMBOLS ** (order + 1), return_inverse=True)
        count = np.bincount(at, n)
        contexts, owner = np.unique(runs // SYMBOLS, return_inverse=True)
        total, distinct = np.bincount(owner, count), np.bincount(owner)
        escape = np.where(distinct < SYMBOLS, distinct / (total + distinct), 0)
        odds = count / total[owner] * (1 - escape[owner])
        # What the shorter context gives to the symbols not seen in this one.
        left = 1 - np.bincount(owner, shorter_odds[np.searchsorted(shorter, runs % SYMBOLS**order)])
        bits = np.where(escape > 0, np.log2(np.maximum(left, 1e-15)) - np.log2(np.maximum(escape, 1e-300)), 0)
        levels.append(Level(runs.astype(np.uint32), -np.log2(odds).astype(np.float32), contexts.astype(np.uint32), bits.astype(np.float32)))
        shorter, shorter_odds = runs, odds
    return levels


def _find(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return at, sorted_codes[at] == codes


def _code_lengths(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Bits of the last symbol of each run of four, after the three before it."""
    bits = np.full(len(grams), np.log2(SYMBOLS))
    for order, level in enumerate(levels):
        runs = (grams % SYMBOLS ** (order + 1)).astype(np.uint32)
        at, known = _find(level.contexts, runs // np.uint32(SYMBOLS))
        bits[known] += level.escape[at[known]]
        at, seen = _find(level.runs, runs)
        bits[seen] = level.bits[at[seen]]
    return bits


def _predictor(model: LanguageModel):
    """A function from a batch to the language, score and bits of its texts."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    parts = model.parts

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column("text")
        cost = np.zeros((len(column), len(names) - 1))
        first = 0
        for part in parts:
            # Only a model of one part stays in memory. Encrypted broadcasts have no path to read again.
            path = getattr(part, "_path", None)
            levels = part.load_from_path(path) if path and len(parts) > 1 else part.value
            row = 0
            for piece in chunks([batch.select(["text"])], size=1 << 20):
                symbols, before, bounds = _contexts(piece.column("text"))
                grams, at = np.unique(before.astype(np.int64) * SYMBOLS + symbols, return_inverse=True)
                filled = np.flatnonzero(np.diff(bounds))
                for k, language in enumerate(levels if len(filled) else (), first):
                    cost[row + filled, k] = np.add.reduceat(_code_lengths(language, grams)[at], bounds[filled])
                row += len(piece)
            first += len(levels)
            del levels
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        known = lettered & (len(names) > 1)
        best, score, mean = np.full(len(column), len(names) - 1), np.zeros(len(column)), np.full(len(column), np.nan)
        if known.any():
            best[known] = cost[known].argmin(1)
            least = cost[known].min(1)
            score[known] = 1 / np.exp2(least[:, None] - cost[known]).sum(1)
            size = pc.binary_length(column.cast(pa.large_string())).to_numpy(zero_copy_only=False)
            mean[known] = least / size[known]
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array(mean, mask=~known)]

    return predict
