"""URL filter: explicit host and path rules, then a classifier of the words in the address.

Host names run words together. A unigram model of the words on all pages splits them: the
Viterbi algorithm picks the split of highest probability. A multinomial naive Bayes model
over the words of host and path then separates unwanted addresses. It is taught by a short
list of telling words: addresses that contain one are its examples of unwanted ones, all
others of wanted ones, and every other word gets its weight from the company it keeps.

Both models count every word, however rare, so they stay tables. Addresses are handled in
small blocks, and each block looks up only what it can contain.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.llm.words import NON_ALPHANUMERIC, Words, chunks
from plaudit.session import materialize

#: Words that mark an address as gambling, adult, spam, advertising or counterfeit medicine.
TELLING_WORDS = frozenset("ads adult bet bets betting casino cheap escort loans lottery pills poker porn sex slots spam viagra xxx".split())

_LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MAX_WORD = 24
#: Characters of addresses in one block; bounds what a task holds.
BLOCK_CHARS = 1 << 15


@dataclass
class AddressModel:
    """What is known of all words.

    words: word and n, how often pages have it; added: the same for telling words that no page
    has; total: the sum of both; seen: word, and how often unwanted and wanted addresses have
    it; sides: the sums of these two, each with one more for every word; prior: the log odds
    that an address is unwanted before any word.
    """

    words: DataFrame
    added: dict[str, int]
    total: int
    seen: DataFrame
    sides: tuple[int, int]
    prior: float


def split_name(name: str, cost: dict[str, float]) -> list[str]:
    """The most probable split of a name into words; an unknown run costs more for each character."""
    best, back = [0.0] + [math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for begin in range(max(0, end - _MAX_WORD), end):
            total = best[begin] + cost.get(name[begin:end], 12.0 + 4.0 * (end - begin))
            if total < best[end]:
                best[end], back[end] = total, begin
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def count_words(pages: DataFrame) -> DataFrame:
    """All words of two or more characters in `html` over all pages: word, n."""
    return (
        pages.select(F.col("html").cast("string").alias("text"))
        .mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def train(pages: DataFrame, telling: Collection[str] = TELLING_WORDS) -> AddressModel:
    """Learn the splitting of names from `html` and the classifier from `url` of all pages.

    Null columns are skipped; without any page the model allows everything.
    """
    words = materialize(count_words(pages))
    total = words.agg(F.sum("n")).first()[0] or 0
    added = {}
    for word in sorted(set(telling) - {r.word for r in words.where(F.col("word").isin(*telling)).collect()}):
        added[word] = max(1, total // 100_000)
        total += added[word]
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, telling)).cast("array<string>"))
    seen = materialize(
        _split(_addresses(pages), words, added, total)
        .select("n", unwanted.alias("unwanted"), F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*[F.sum(F.when(F.col("unwanted") == side, F.col("n")).otherwise(0)).alias(name) for name, side in (("unwanted", True), ("wanted", False))])
    )
    sums = seen.agg(F.sum("unwanted"), F.sum("wanted"), F.count("*")).first()
    return AddressModel(words, added, total, seen, ((sums[0] or 0) + sums[2], (sums[1] or 0) + sums[2]), -math.log(3))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: AddressModel) -> DataFrame:
    """`pages` with host, path, rule, verdict, score and words, from `url`.

    rules are (verdict, host/path) pairs. A rule fits its host and all subdomains if the
    url's path starts with the rule's; the longest wins, the first of equals. Without a
    rule the model decides: `block` if the odds are above one. score is the model's
    probability that the address is unwanted, words are what it read. A url that is null
    or has no `://` has an empty host and path. Input columns with the names of the new
    ones are replaced.
    """
    fields = [T.StructField(n, T.StringType()) for n in ("host", "path", "rule", "verdict")]
    fields += [T.StructField("score", T.DoubleType()), T.StructField("words", T.ArrayType(T.StringType()))]
    pages = pages.drop(*(f.name for f in fields))
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))
    addresses = _split(_addresses(pages), model.words, model.added, model.total)
    judge = _judge(by_host, model.sides, model.prior)
    judged = _look_up(addresses, lambda block: {w for words in block.column("words").to_pylist() for w in words}, model.seen, judge, T.StructType([T.StructField("_url", T.StringType()), *fields]))
    return pages.join(judged, _url() == F.col("_url"), "left").drop("_url")


def _url() -> F.Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _addresses(pages: DataFrame) -> DataFrame:
    """Distinct urls, how many pages have each, and the block it belongs to; null counts as empty."""
    urls = materialize(pages.select(_url().alias("url")).groupBy("url").agg(F.count("*").alias("n")))
    size = urls.agg(F.sum(F.length("url"))).first()[0] or 0
    return urls.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(size // BLOCK_CHARS + 1)))


def _look_up(rows: DataFrame, asked: Callable[[pa.Table], Iterable[str]], table: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """`use` of each block of `rows` and the rows of `table` for the words that the block asks for.

    A block asks for a word once, however many of its rows have it, so that a word in
    every address makes no task longer than others.
    """

    def ask(block: pa.Table) -> pa.Table:
        words = pa.array(asked(block), pa.string())
        return pa.table({"block": pa.repeat(block.column("block")[0], len(words)), "word": words})

    found = rows.groupBy("block").applyInArrow(ask, "block long, word string").join(table, "word")
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(use, schema)


def _split(addresses: DataFrame, words: DataFrame, added: dict[str, int], total: int) -> DataFrame:
    """`addresses` with the words of host and path; numbers count as one word."""

    def parts(block: pa.Table) -> list[list[str]]:
        return [_LETTERS.findall(f"{host} {path.lower()}") for host, path in map(address, block.column("url").to_pylist())]

    def runs(block: pa.Table) -> set[str]:
        names = {part for row in parts(block) for part in row if not part.isdigit()}
        return {name[i:j] for name in names for i in range(len(name)) for j in range(i + 1, min(len(name), i + _MAX_WORD) + 1)}

    def split(block: pa.Table, found: pa.Table) -> pa.Table:
        counts = added | dict(zip(found.column("word").to_pylist(), found.column("n").to_pylist(), strict=True))
        cost = {word: math.log(total / n) for word, n in counts.items()}
        rows = parts(block)
        names = {part: ["0"] if part.isdigit() else split_name(part, cost) for row in rows for part in row}
        return block.append_column("words", pa.array([[w for part in row for w in names[part]] for row in rows], pa.list_(pa.string())))

    return _look_up(addresses, runs, words, split, "url string, n long, block long, words array<string>")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per task, so that a very frequent word reaches the shuffle once a task."""
    total: dict[str, int] = {}
    for batch in chunks(batches):
        words = Words(batch.column("text"), NON_ALPHANUMERIC, lower=True)
        _, at, n = np.unique(words.hashes(), return_index=True, return_counts=True)
        size = words.end[at] - words.start[at]
        data = words.data.tobytes()
        for begin, length, count in zip(words.start[at].tolist(), size.tolist(), n.tolist(), strict=True):
            if 1 < length <= 4 * _MAX_WORD:
                word = data[begin : begin + length].decode("utf-8", "replace").lower()
                total[word] = total.get(word, 0) + count
        if len(total) > 1_000_000:
            yield _table(total.items(), ["word", "n"])
            total = {}
    yield _table(total.items(), ["word", "n"])


def _table(rows, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    types = [pa.string(), *[pa.int64()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _judge(rules: dict[str, list[tuple[str, str, str]]], sides: tuple[int, int], prior: float):
    def judge(block: pa.Table, found: pa.Table) -> pa.Table:
        weight = {r["word"]: math.log((r["unwanted"] + 1) / sides[0]) - math.log((r["wanted"] + 1) / sides[1]) for r in found.to_pylist()}
        rows = []
        for url, words in zip(block.column("url").to_pylist(), block.column("words").to_pylist(), strict=True):
            host, path = address(url)
            labels = host.split(".")
            fits = [r for k in range(len(labels)) for r in rules.get(".".join(labels[k:]), ()) if path.startswith(r[0])]
            best = max(fits, key=lambda r: len(r[1]), default=None)
            odds = prior + sum(weight.get(w, 0.0) for w in words)
            rows.append((url, host, path, best and best[1], best[2] if best else "block" if odds > 0 else "allow", 1 / (1 + math.exp(min(700, -odds))), words))
        types = [*[pa.string()] * 5, pa.float64(), pa.list_(pa.string())]
        names = ["_url", "host", "path", "rule", "verdict", "score", "words"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return judge
