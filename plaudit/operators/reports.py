"""Dashboard reports over the stored tables.

Each report takes stored-table frames and an optional ``products`` filter (a
product selector: keep rows whose product is exactly one of them). Values shown
at one or two decimals are rounded half away from zero on their shortest decimal
form; ratios are rounded from exact integer sums. Top-k reports break ties by the
smaller id so that their output is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import cents, round1, round1_ratio, round2_half_up
from plaudit.operators.running import running_totals

TOP_K = 15

AddTexts = Callable[[DataFrame], DataFrame]


def _only(df: DataFrame, products: Sequence[str] | None, column: str = "product") -> DataFrame:
    return df if products is None else df.where(F.col(column).isin(list(products)))


def product_health(latest: DataFrame) -> DataFrame:
    """Weighted scores, best first, of the snapshots at each product's latest review time."""
    return (
        latest.select("product", "smart_weighted_score", "total_reviews")
        .orderBy(F.desc_nulls_last("smart_weighted_score"), "product", "total_reviews")
        .select("product", "smart_weighted_score")
    )


def product_leaderboard(latest: DataFrame) -> DataFrame:
    """All scores, best first, of the snapshots at each product's latest review time."""
    return (
        latest.select(
            "product",
            "total_reviews",
            round1(F.col("average_score")).alias("average_score"),
            round1(F.col("smart_weighted_score")).alias("smart_weighted_score"),
            "sum_score",
            round1(F.col("sum_weight")).alias("sum_weight"),
            F.col("smart_weighted_score").alias("_order"),
        )
        .orderBy(F.desc_nulls_last("_order"), "product", "total_reviews")
        .drop("_order")
    )


def active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))


def total_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("review_count"))


def _sentiment_counts() -> list:
    return [
        F.sum(F.when(F.col("sentiment") == s, 1).otherwise(0)).cast("long").alias(s.lower())
        for s in ("POSITIVE", "NEUTRAL", "NEGATIVE")
    ]


def sentiment_ratio(reviews: DataFrame) -> DataFrame:
    """Counts of the declared sentiments; all null when there are no reviews."""
    return reviews.agg(*_sentiment_counts())


def sentiment_breakdown(reviews: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    return _only(reviews, products).groupBy("product").agg(*_sentiment_counts()).orderBy("product")


def review_feed(analysis: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    return (
        _only(analysis, products)
        .select(
            "id",
            "product",
            "sentiment_score",
            round2_half_up(F.col("weight")).alias("weight"),
            F.substring("body", 1, 150).alias("body_preview"),
            "timestamp",
        )
        .orderBy(F.desc("id"))
    )


def _top(analysis: DataFrame, products, order, body, add_texts) -> DataFrame:
    top = _only(analysis, products).orderBy(order, "id").limit(TOP_K)
    if add_texts is not None:
        top = add_texts(top).orderBy(order, "id").limit(TOP_K)
    return top.select(
        "id", "product", "sentiment_score", round2_half_up(F.col("weight")).alias("weight"), body, "timestamp"
    )


# The reports below show few reviews of many. An analysis may come without its texts when
# ``add_texts`` gives the picked rows their ``body``: then no other text is moved.


def best_reviews(analysis: DataFrame, products: Sequence[str] | None = None, add_texts: AddTexts | None = None) -> DataFrame:
    return _top(analysis, products, F.desc("sentiment_score"), F.col("body"), add_texts)


def worst_reviews(analysis: DataFrame, products: Sequence[str] | None = None, add_texts: AddTexts | None = None) -> DataFrame:
    return _top(analysis, products, F.asc("sentiment_score"), F.col("body"), add_texts)


def highest_weight_reviews(analysis: DataFrame, products: Sequence[str] | None = None, add_texts: AddTexts | None = None) -> DataFrame:
    return _top(analysis, products, F.desc("weight"), F.substring("body", 1, 120).alias("body_preview"), add_texts)


def lowest_weight_reviews(analysis: DataFrame, products: Sequence[str] | None = None, add_texts: AddTexts | None = None) -> DataFrame:
    return _top(analysis, products, F.asc("weight"), F.substring("body", 1, 120).alias("body_preview"), add_texts)


def alert_annotations(alerts: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """Trend-chart annotations: ``<product> -<drop at 1 dp>% | <summary>`` at first detection."""
    drop_text = F.round(F.col("drop_percentage").cast("decimal(38,18)"), 1).cast("decimal(38,1)").cast("string")
    text = F.concat(F.col("product"), F.lit(" -"), drop_text, F.lit("% | "), F.col("summary"))
    return _only(alerts, products).select(
        F.col("first_detected").alias("time"), text.alias("text"), F.col("severity").alias("tags")
    )


def raw_scores(analysis: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    return (
        _only(analysis, products)
        .select("id", F.col("timestamp").alias("time"), "sentiment_score", "product")
        .orderBy("id")
    )


def weighted_score_trend(rankings: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    return (
        _only(rankings, products)
        .select(F.col("timestamp").alias("time"), "product", "total_reviews", "smart_weighted_score")
        .orderBy("time", "product", "total_reviews")
    )


def rolling_average(
    analysis: DataFrame, products: Sequence[str] | None = None, span: int = 15
) -> DataFrame:
    """Per product in ``(timestamp, id)`` order: mean of this score and up to ``span - 1`` before it.

    Positions and running score sums come from skew-safe running totals
    (chunked by review hour); the sum ``span`` rows back comes from one
    equi-join on ``(product, position)``.
    """
    rows = _only(analysis, products).select(
        "id",
        "product",
        "timestamp",
        "sentiment_score",
        F.date_trunc("hour", "timestamp").alias("_chunk"),
    )
    totals = running_totals(
        rows, "product", ["_chunk", "timestamp", "id"], {"_sum": F.col("sentiment_score")}, position="_pos"
    )
    back = totals.select(
        "product", (F.col("_pos") + span).alias("_pos"), F.col("_sum").alias("_sum_back")
    )
    joined = totals.join(back, ["product", "_pos"], "left")
    count = F.least(F.col("_pos"), F.lit(span))
    mean = (F.col("_sum") - F.coalesce(F.col("_sum_back"), F.lit(0))).cast("double") / count.cast("double")
    return joined.select(
        "id", F.col("timestamp").alias("time"), "product", mean.alias("rolling_average")
    ).orderBy("time", "product", "id")


def weighted_vs_unweighted(analysis: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    c = cents(F.col("weight"))
    per_product = _only(analysis, products).groupBy("product").agg(
        F.sum(F.col("sentiment_score").cast("long")).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("sentiment_score").cast("decimal(38,0)") * c).alias("_sc"),
        F.sum(c).alias("_c"),
    )
    return per_product.select(
        "product",
        round1_ratio(F.col("_s"), F.col("_n")).alias("average_score"),
        round1_ratio(F.col("_sc"), F.col("_c")).alias("weighted_score"),
    ).orderBy("product")


def reputation_vs_score(
    reviews: DataFrame, analysis: DataFrame, products: Sequence[str] | None = None
) -> DataFrame:
    """Declared reputation next to the model's score; filter and output use the inferred product."""
    scored = _only(analysis, products).select("id", "sentiment_score", "product")
    return reviews.select("id", "reviewer_reputation").join(scored, "id", "inner").select(
        "id", "reviewer_reputation", "sentiment_score", "product"
    )


def alert_log(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        "product",
        "severity",
        round1(F.col("previous_average")).alias("previous_average"),
        round1(F.col("current_average")).alias("current_average"),
        round1(F.col("drop_percentage")).alias("drop_percentage"),
        "summary",
        "timestamp",
    ).orderBy(F.desc("timestamp"), "product")


def alert_before_after(alerts: DataFrame) -> DataFrame:
    return (
        alerts.select(
            "product",
            round1(F.col("previous_average")).alias("previous_average"),
            round1(F.col("current_average")).alias("current_average"),
            F.col("drop_percentage").alias("_d"),
        )
        .orderBy(F.desc("_d"), "product")
        .drop("_d")
    )


def drop_ranking(alerts: DataFrame) -> DataFrame:
    return (
        alerts.select("product", round1(F.col("drop_percentage")).alias("drop_percentage"),
                      F.col("drop_percentage").alias("_d"))
        .orderBy(F.desc("_d"), "product")
        .drop("_d")
    )


def reputation_score_profile(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("reviewer_reputation").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.sum(F.col("sentiment_score").cast("long")).cast("double") / F.count(F.lit(1))).alias("average_score"),
    ).orderBy("reviewer_reputation")
