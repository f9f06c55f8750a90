"""Token counts of documents in flat token files, which have no index.

A file is a run of fixed-width token ids; an end-of-document id closes each document. Tasks
read blocks of a file and search them for that id with vector operations. A document may
span blocks: each block reports how many tokens follow its last separator, and a running
sum over these small reports gives every block what the ones before it left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.llm import packing
from plaudit.llm.words import chunks

#: Bytes of a file that a task searches at a time; a multiple of every token width.
BLOCK_BYTES = 16 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, dtype: str = "<u4") -> None:
    """Write the token ids of `text` as flat `.bin` files in `folder`, each text's followed by `end_id`.

    A null text is written as an empty one. `dtype` must hold the vocabulary's largest id. A
    file gets its final name only when it is complete, so a task that runs twice leaves one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        system, root = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name = f"{root}/part-{context.partitionId():06d}"
        with system.open_output_stream(f"{name}.{context.taskAttemptId()}") as out:
            for batch in chunks(batches):
                out.write(packing.column_tokenizer(tokenizer).encode(batch.column("text"), end_id)[0].astype(dtype))
        system.move(f"{name}.{context.taskAttemptId()}", f"{name}.bin")
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["name"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    texts.mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()


def document_token_counts(spark: SparkSession, folder: str, end_id: int = 0, dtype: str = "<u4", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the `.bin` files under `folder`: file, doc, start, n_tokens, closed.

    doc counts documents of a file from 0, start is the position of the first token in the
    file, n_tokens excludes the separator, so two separators in a row enclose an empty
    document. Tokens after a file's last separator are a document that is not closed. An
    empty file has none. A file's size must be a multiple of the token width. Folder paths
    are those that both Spark and Arrow's file systems read, such as file: and hdfs:.
    """
    width = np.dtype(dtype).itemsize
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.bin").load(folder)
        .select(F.col("path").alias("file"), "length").where("length > 0")
    )
    step = block_bytes // width
    blocks = files.select("file", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {step * width})")).alias("block"))
    found = (
        blocks.repartition("file", "block")
        .mapInArrow(_search(end_id, dtype, step), "file string, block long, first long, last long, n_found long, n_tokens long, ends array<long>")
    )
    # A working table rather than a cache: each file is read once, and lost executors lose nothing.
    found = found.checkpoint()
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reports = found.select("file", "block", "last", "n_found", "n_tokens").select(
        "file",
        "block",
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("opened"),
        F.coalesce(F.sum("n_found").over(before), F.lit(0)).alias("doc0"),
        F.lead("block").over(order).isNull().alias("is_last"),
        (F.col("block") * step + F.col("n_tokens")).alias("length"),
    )
    joined = found.select("file", "block", "ends", "last").join(reports, ["file", "block"])
    ends = F.when(F.col("is_last") & (F.coalesce("last", F.col("opened") - 1) + 1 < F.col("length")), F.concat("ends", F.array("length"))).otherwise(F.col("ends"))
    rows = joined.select("file", "opened", "doc0", "last", ends.alias("all"), F.posexplode(ends).alias("k", "stop"))
    start = F.when(F.col("k") == 0, F.col("opened")).otherwise(F.get("all", F.col("k") - 1) + 1)
    return rows.select(
        "file",
        (F.col("doc0") + F.col("k")).alias("doc"),
        start.alias("start"),
        (F.col("stop") - start).alias("n_tokens"),
        F.coalesce(F.col("stop") <= F.col("last"), F.lit(False)).alias("closed"),
    )


def _search(end_id: int, dtype: str, step: int):
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = pafs.FileSystem.from_uri(row["file"])
                begin = row["block"] * step
                with system.open_input_file(path) as source:
                    data = source.read_at(min(step * width, row["length"] - begin * width), begin * width)
                tokens = np.frombuffer(data, dtype)
                ends = np.flatnonzero(tokens == end_id) + begin
                last = int(ends[-1]) if len(ends) else None
                first = int(ends[0]) if len(ends) else None
                values = [[row["file"]], [row["block"]], [first], [last], [len(ends)], [len(tokens)], [ends]]
                types = [pa.string(), *[pa.int64()] * 5, pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], ["file", "block", "first", "last", "n_found", "n_tokens", "ends"])

    return search
