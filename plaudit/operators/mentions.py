"""Which products review bodies name, by the aliases of the catalog."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(text: Column) -> Column:
    """Lower-cased, with each run of spaces, tabs and line breaks as one space."""
    return F.regexp_replace(F.lower(text), "[ \t\r\n]+", " ")


def product_alias_mentions(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product and alias, how many reviews name the product so, and by any alias.

    reviews needs ``product`` (as declared) and ``body``, a row for each message. A body
    contains an alias where neither a letter nor a digit touches it. One automaton finds all aliases of
    a body in a single pass, overlapping ones too. Tasks add up their counts, so only a row
    per alias leaves them. The catalog's aliases are held by every task.
    """
    named = (
        catalog.where("product_code is not null").select(F.col("product_code").alias("product"), F.explode("aliases").alias("alias"))
        .select("product", F.trim(comparable(F.col("alias"))).alias("alias")).where("alias != ''").distinct()
    )
    owners = defaultdict(list)
    for product, alias in named.collect():
        owners[alias].append(product)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for alias in owners:
            automaton.add_word(alias, alias)
        automaton.make_automaton()
        counts: Counter = Counter()
        for batch in batches if owners else ():
            for declared, body in zip(batch.column("product").to_pylist(), batch.column("body").to_pylist(), strict=True):
                found = {alias for end, alias in automaton.iter(body) if _free(body, end + 1 - len(alias), end + 1)} if body else ()
                products = {product for alias in found for product in owners[alias]}
                counts.update(("alias_messages", p, alias) for alias in found for p in owners[alias])
                counts.update(("declared_messages", declared, alias) for alias in found if declared in owners[alias])
                counts.update(("named_messages", p, None) for p in products)
                counts.update(("second_product_messages", p, None) for p in products if len(products) > 1)
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.string()] * 3 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["kind", "product", "alias", "n"])

    counted = reviews.select("product", comparable(F.col("body")).alias("body")).mapInArrow(count, "kind string, product string, alias string, n long")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)

    per_alias = counted.where("alias is not null").groupBy("product", "alias").agg(total("alias_messages"), total("declared_messages"))
    per_product = counted.where("alias is null").groupBy("product").agg(total("named_messages"), total("second_product_messages"))
    return named.join(per_alias, ["product", "alias"], "left").join(per_product, "product", "left").na.fill(0)


def _free(text: str, begin: int, end: int) -> bool:
    """Whether neither a letter nor a digit touches ``text[begin:end]``."""
    return not (text[begin - 1 : begin].isalnum() or text[end : end + 1].isalnum())
