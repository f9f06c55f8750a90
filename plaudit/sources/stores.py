"""The four stored tables and how changes are merged into them.

``reviews`` (key ``id``), ``review_analysis`` (key ``id``), ``product_ranking``
(no key, append only) and ``product_alerts`` (key ``product``).

Merges are expressed as DataFrame jobs: the current rows and the incoming rows
are unioned with an ordering column and the last row per key wins. On a file
system a stored table is a folder with an optional ``base`` snapshot and a
``log`` of per-batch folders; each micro-batch writes
only its own ``batch_id=<n>`` folder, once, so replaying a batch changes nothing, and
readers see the latest row per key. :func:`write_jdbc` merges into a database
table instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("reviewer_reputation", T.IntegerType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("sentiment_score", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RANKING_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("total_reviews", T.LongType()),
        T.StructField("sum_score", T.LongType()),
        T.StructField("sum_weight", T.DoubleType()),
        T.StructField("average_score", T.DoubleType()),
        T.StructField("smart_weighted_score", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("previous_average", T.DoubleType()),
        T.StructField("current_average", T.DoubleType()),
        T.StructField("drop_percentage", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("first_detected", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

STORED_TABLES = {
    "reviews": (REVIEWS_SCHEMA, ["id"]),
    "review_analysis": (ANALYSIS_SCHEMA, ["id"]),
    "product_ranking": (RANKING_SCHEMA, []),
    "product_alerts": (ALERTS_SCHEMA, ["product"]),
}


def _names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Columns of a change written to each stored table's log: the row plus its order.
REVIEW_CHANGE_COLUMNS = [*_names(REVIEWS_SCHEMA), "msg_time", "msg_partition", "msg_offset"]
ANALYSIS_CHANGE_COLUMNS = [*_names(ANALYSIS_SCHEMA), "window_start", "answer_id", "item_pos"]
RANKING_CHANGE_COLUMNS = _names(RANKING_SCHEMA)
ALERT_CHANGE_COLUMNS = [*[c for c in _names(ALERTS_SCHEMA) if c != "first_detected"], "alert_seq"]


def latest_per_key(rows: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each ``key`` (one shuffle by key,
    with partial aggregation before it)."""
    if columns == [key]:
        return rows.select(key).distinct()
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    picked = rows.groupBy(key).agg(F.max_by(payload, order).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in columns if c != key]).select(*columns)


def upsert_reviews(store: DataFrame, decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge decoded messages into the stored reviews by id.

    A new id is inserted; for a known id the last message in arrival order
    ``(msg_time, msg_partition, msg_offset)`` replaces every other column. Stored
    rows that no message carries stay as they are. ``columns`` (with ``id`` first)
    limits what is shuffled and returned.
    """
    cols = columns or _names(REVIEWS_SCHEMA)
    current = store.select(
        *cols,
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("t"),
                 F.lit(None).cast("int").alias("p"), F.lit(None).cast("long").alias("o")).alias("_order"),
    )
    incoming = decoded.select(
        *cols,
        F.struct(F.lit(1).alias("src"), F.col("msg_time").alias("t"),
                 F.col("msg_partition").alias("p"), F.col("msg_offset").alias("o")).alias("_order"),
    )
    return latest_per_key(current.unionByName(incoming), "id", F.col("_order"), cols)


def upsert_analysis(analysed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The stored analysis: per id, its last analysed row in processing order.

    ``columns`` (with ``id`` first) limits what is shuffled and returned."""
    cols = columns or _names(ANALYSIS_SCHEMA)
    order = F.struct("window_start", "answer_id", "item_pos")
    return latest_per_key(analysed, "id", order, cols)


def upsert_alerts(store: DataFrame, alerts: DataFrame) -> DataFrame:
    """Merge alerts (with their summaries) into the stored alerts by product.

    A product's last alert supplies the values and ``timestamp``;
    ``first_detected`` comes from the stored row when there was one, else from the
    product's first alert, and never changes afterwards.
    """
    cols = _names(ALERTS_SCHEMA)
    current = store.select(
        *cols, F.struct(F.lit(0).alias("src"), F.lit(0).alias("seq")).alias("_order")
    )
    incoming = alerts.select(
        "product",
        "previous_average",
        "current_average",
        "drop_percentage",
        "severity",
        "summary",
        F.col("alert_time").alias("first_detected"),
        F.col("alert_time").alias("timestamp"),
        F.struct(F.lit(1).alias("src"), F.col("alert_seq").alias("seq")).alias("_order"),
    )
    both = current.unionByName(incoming)
    values = F.struct(*[F.col(c) for c in cols if c not in ("product", "first_detected")])
    merged = both.groupBy("product").agg(
        F.max_by(values, F.col("_order")).alias("_last"),
        F.min_by(F.col("first_detected"), F.col("_order")).alias("first_detected"),
    )
    return merged.select(
        "product",
        *[F.col("_last")[c].alias(c) for c in cols if c not in ("product", "first_detected", "timestamp")],
        "first_detected",
        F.col("_last")["timestamp"].alias("timestamp"),
    ).select(*cols)


class StoredTables:
    """Stored tables in a folder.

    Layout: ``<root>/<table>/gen=<k>/base`` (a snapshot) and
    ``<root>/<table>/gen=<k>/log/batch_id=<n>`` (one folder per micro-batch).
    Readers use the highest generation. Emptying a table on reset starts a new,
    empty generation, so nothing is ever deleted; a micro-batch whose folder is
    already committed is not written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def path_exists(self, path: str) -> bool:
        """Whether ``path`` exists on the table store's file system."""
        hpath, fs = self._fs(path)
        return fs.exists(hpath)

    def write_once(self, df: DataFrame, path: str, *partition_by: str) -> None:
        """Write ``df`` to ``path`` unless it is already there. The folder gets its name
        only when it is complete, so readers and streams see all of its files or none."""
        if self.path_exists(path):
            return
        hidden = f"{path.rpartition('/')[0]}/_writing-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(hidden)
        source, fs = self._fs(hidden)
        if not fs.rename(source, self._fs(path)[0]):
            raise OSError(f"could not move {hidden} to {path}")

    def last_batch(self, name: str, before: int | None = None) -> str | None:
        """The folder of the last batch written under ``name``, or of the last one before ``before``."""
        hpath, fs = self._fs(f"{self.root}/{name}")
        names = [st.getPath().getName() for st in fs.listStatus(hpath)] if fs.exists(hpath) else []
        batches = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]
        found = max((n for n in batches if before is None or n < before), default=None)
        return None if found is None else f"{self.root}/{name}/batch_id={found}"

    def _generation(self, table: str) -> int | None:
        hpath, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(hpath):
            return None
        gens = [
            int(st.getPath().getName().split("=", 1)[1])
            for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith("gen=")
        ]
        return max(gens) if gens else None

    def folder(self, table: str) -> str:
        gen = self._generation(table)
        if gen is None:
            raise ValueError(f"stored table {table} does not exist under {self.root}")
        return f"{self.root}/{table}/gen={gen}"

    def exists(self, table: str) -> bool:
        return self._generation(table) is not None

    def init(self, table: str, seed: DataFrame | None = None, reset: bool = False) -> None:
        """Create ``table`` if missing (from ``seed`` when given); start it empty on ``reset``."""
        schema, _ = STORED_TABLES[table]
        gen = self._generation(table)
        if gen is not None and not reset:
            return
        rows = seed.select(*_names(schema)) if (seed is not None and not reset) else self.spark.createDataFrame(
            [], schema
        )
        new_gen = 0 if gen is None else gen + 1
        rows.write.mode("errorifexists").parquet(f"{self.root}/{table}/gen={new_gen}/base")

    def write_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes once; a retry of a committed batch does nothing."""
        self.write_once(rows, f"{self.folder(table)}/log/batch_id={batch_id}")

    def log(self, table: str, schema: T.StructType) -> DataFrame:
        path = f"{self.folder(table)}/log"
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not self.path_exists(path):
            return self.spark.createDataFrame([], with_batch)
        return self.spark.read.schema(with_batch).parquet(path)

    def base(self, table: str) -> DataFrame:
        schema, _ = STORED_TABLES[table]
        return self.spark.read.schema(schema).parquet(f"{self.folder(table)}/base")

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def read(self, table: str) -> DataFrame:
        """The table as readers see it: the latest row per key, or every appended row."""
        schema, keys = STORED_TABLES[table]
        base = self.base(table)
        if table == "product_ranking":
            logged = self.log(table, RANKING_SCHEMA)
            return base.unionByName(logged.select(*_names(schema)))
        if table == "reviews":
            logged = self.log(table, change_schema(REVIEWS_SCHEMA, ["msg_time", "msg_partition", "msg_offset"]))
            return upsert_reviews(base, logged)
        if table == "review_analysis":
            logged = self.log(table, change_schema(ANALYSIS_SCHEMA, ["window_start", "answer_id", "item_pos"]))
            union = base.select(
                *_names(schema),
                F.lit(None).cast("timestamp").alias("window_start"),
                F.lit(None).cast("long").alias("answer_id"),
                F.lit(None).cast("int").alias("item_pos"),
            ).unionByName(logged.drop("batch_id"))
            return upsert_analysis(union)
        logged = self.log(table, change_schema(ALERTS_SCHEMA, ["alert_seq"]))
        alerts = logged.select(
            *[c for c in _names(ALERTS_SCHEMA) if c not in ("first_detected", "timestamp")],
            F.col("timestamp").alias("alert_time"),
            "alert_seq",
        )
        return upsert_alerts(base, alerts)


def change_schema(schema: T.StructType, extra: list[str]) -> T.StructType:
    types = {
        "msg_time": T.TimestampType(),
        "msg_partition": T.IntegerType(),
        "msg_offset": T.LongType(),
        "window_start": T.TimestampType(),
        "answer_id": T.LongType(),
        "item_pos": T.IntegerType(),
        "alert_seq": T.IntegerType(),
    }
    return T.StructType(list(schema.fields) + [T.StructField(c, types[c]) for c in extra])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored table snapshot for the reports, rows unchanged."""
    return spark.read.parquet(path)


def merge_statement(
    table: str, staging: str, columns: list[str], keys: list[str], insert_only: Collection[str] = ()
) -> str:
    """SQL that moves staged rows into ``table``: known keys are updated, new ones inserted."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys and c not in insert_only)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        + (f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else "")
        + f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    batch_size: int = 20,
    properties: dict | None = None,
    insert_only: Collection[str] = (),
) -> None:
    """Batched database write merged on ``keys``: rows go to a staging table with
    JDBC batches of ``batch_size``, then one ``MERGE`` moves them into ``table``.
    Without keys the rows are appended. Columns in ``insert_only``, such as an alert's
    ``first_detected``, keep their value in known rows. The database must accept SQL:2003 MERGE."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if not keys:
        df.write.mode("append").jdbc(url, table, properties=props)
        return
    staging = f"{table}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=props)
    statement = merge_statement(table, staging, df.columns, keys, insert_only)
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "batchsize":
            jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()
