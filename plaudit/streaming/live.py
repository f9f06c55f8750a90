"""Live scoring: send each 30-second window of the review stream to a model.

Model calls cost money and time, so an answer is stored before anything is made of it, and
a batch that is retried after a failure goes on from the answers it finds. For each
micro-batch:

1. Messages that were read before are left out, the rest are decoded.
2. Messages of windows that are still open wait in a small table for the next batch. A
   window closes when a message arrives after its end.
3. The closed windows' reviews are sent to the model, at most 40 in a request, and the
   answers stored, a block of requests at a time.
4. The stored answers are parsed and joined to their reviews, and written to the analysed log
   and the stored analysis.

Every step writes its own folder, once, and depends on stored rows only, so it gives the same
result each time it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.operators import scoring
from plaudit.session import fresh_folder
from plaudit.settings import ScoringSettings
from plaudit.sources import topic
from plaudit.sources.stores import StoredTables
from plaudit.streaming.scoring import ANSWER_COLUMNS, ScoringOutputs
from plaudit.streaming.seen import SeenMessages
from plaudit.streaming.topic import file_source, run_to_end

#: Requests whose answers are stored together; a failure loses at most this many answers.
STORED_REQUESTS = 10_000
#: Requests that a window may take; its answers are numbered within this range.
WINDOW_REQUESTS = 1 << 24

_WAITING = "msg_partition int, msg_offset long, msg_time timestamp, id long, product string, sentiment string, body string, reviewer_reputation int, verified_purchase boolean, timestamp timestamp"


class LiveScoring:
    """The state and outputs of live scoring under ``root``.

    ``make_model`` is shipped to the tasks and builds a callable there, from a request's
    prompt to the model's answer. Messages of a window that arrive after it was scored are
    sent in further requests, and their answers follow those before them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: DataFrame,
        make_model: Callable[[], Callable[[str], str]],
        template: str = scoring.DEFAULT_TEMPLATE,
        settings: ScoringSettings = ScoringSettings(),
    ):
        self.spark, self.root, self.catalog = spark, root.rstrip("/"), catalog
        self.make_model, self.template, self.settings = make_model, template, settings
        self.outputs = ScoringOutputs(spark, f"{self.root}/out")
        self.files = StoredTables(spark, self.root)
        self.seen = SeenMessages(spark, self.root)

    def start(self, source: DataFrame, available_now: bool = False):
        """Score a stream of raw messages: for ever, or up to what is there now."""
        writer = source.writeStream.foreachBatch(self.handle).option("checkpointLocation", f"{self.root}/checkpoint")
        live = {"processingTime": f"{self.settings.window_seconds} seconds"}
        return writer.trigger(**({"availableNow": True} if available_now else live)).start()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch and score the windows that it closes."""
        try:
            fresh = self.seen.new_messages(batch, batch_id)
            self._score(topic.decode_reviews(fresh, self.catalog), 2 * batch_id)
        finally:
            self.seen.release()

    def close(self) -> None:
        """Score what is still waiting, after the stream has stopped; it can be started again."""
        last = self.files.last_batch("waiting")
        if last:
            # Even steps are micro-batches, so the one after the last of them is free.
            step = int(last.rpartition("=")[2]) | 1
            self._score(self.spark.createDataFrame([], _WAITING), step, close_all=True)

    def analysed_items(self) -> DataFrame:
        """Every answered review, with its place among the answered ones of its window."""
        place = Window.partitionBy("window_start").orderBy("answer_id", "item_pos")
        return self.outputs.analysed_log().withColumn("item_pos", F.row_number().over(place) - 1)

    def _score(self, decoded: DataFrame, step: int, close_all: bool = False) -> None:
        waiting = self.files.last_batch("waiting", step)
        if waiting:
            decoded = decoded.unionByName(self.spark.read.schema(_WAITING).parquet(waiting))
        decoded = decoded.withColumn("window_start", scoring.window_start_of(F.col("msg_time"), self.settings.window_seconds)).persist()
        try:
            open_from = None if close_all else decoded.agg(F.max("window_start")).first()[0]
            still_open = F.lit(False) if open_from is None else F.col("window_start") == F.lit(open_from)
            self.files.write_once(decoded.where(still_open).drop("window_start"), f"{self.root}/waiting/batch_id={step}")
            closed = decoded.where(~still_open)
            answers = self._stored_answers(closed, step)
            parsed = scoring.parse_answers(answers, self.catalog).persist()
            self.outputs.write(parsed, scoring.join_originals(scoring.explode_items(parsed), closed, self.settings), step)
            parsed.unpersist()
        finally:
            decoded.unpersist()

    def _stored_answers(self, closed: DataFrame, step: int) -> DataFrame:
        """The answers for the closed windows; only requests without a stored answer go to the model."""
        folder = f"{self.root}/answers"
        requests = scoring.split_requests(closed, self.template, self.settings)
        span = closed.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"), F.count("*").alias("n")).first()
        if span["n"] and self.files.path_exists(folder):
            # Only files of about the same time are read for windows that had answers before.
            earlier = self.spark.read.schema(ANSWER_COLUMNS + ", step long, block int").parquet(folder)
            earlier = earlier.where(F.col("window_start").between(span["lo"], span["hi"]) & (F.col("step") < step))
            taken = earlier.groupBy("window_start").agg(F.count("*").alias("taken"))
            requests = requests.join(taken, "window_start", "left").withColumn("request_pos", (F.col("request_pos") + F.coalesce("taken", F.lit(0))).cast("int"))
        blocks = max(1, -(-span["n"] // (STORED_REQUESTS * self.settings.max_rows_per_request)))
        window = F.floor(F.unix_seconds("window_start") / self.settings.window_seconds)
        place = F.xxhash64("window_start", "request_pos")
        requests = requests.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int"))
        if blocks > 1:
            # Built and stored once, so that a block reads its own requests only, with a file for each core.
            cores = self.spark.sparkContext.defaultParallelism
            path = f"{self.root}/requests/step={step}"
            self.files.write_once(requests.repartition("block", F.pmod(F.hash("window_start", "request_pos"), F.lit(cores))), path, "block")
            requests = self.spark.read.schema(requests.schema).parquet(path)
        for block in range(blocks):
            part = requests.where(F.col("block") == block)
            answers = scoring.score_reviews(part, self.make_model).select(
                (window * WINDOW_REQUESTS + F.col("request_pos")).alias("answer_id"), "window_start", "answered_at", "call_error", "envelope"
            )
            self.files.write_once(answers, f"{folder}/step={step}/block={block}")
        return self.spark.read.schema(ANSWER_COLUMNS + ", block int").parquet(f"{folder}/step={step}").drop("block")


def live_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    make_model: Callable[[], Callable[[str], str]] | None = None,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Score the exported topic as a live stream would be, by default with the offline keyword model.

    Returns the answered reviews per window. Run again with the same ``root``, it goes on
    where it stopped.
    """
    catalog = spark.read.parquet(f"{tables_dir.rstrip('/')}/product_catalog.parquet")
    live = LiveScoring(spark, root or fresh_folder(spark, "live-scoring"), catalog, make_model or scoring.keyword_model_factory(catalog))
    run_to_end(live.start(file_source(spark, f"{tables_dir.rstrip('/')}/review_messages.parquet", max_files_per_trigger), available_now=True))
    live.close()
    return live.analysed_items().select("window_start", "item_pos", "id", "product", "sentiment_score", "body", "timestamp", "weight")
