"""Product-review analytics on Spark.

Reviews arrive as JSON messages on a topic. They are decoded and validated,
scored in 30-second batches by a language model (recorded answers or a
pluggable model), weighted by reviewer credibility, folded into running
per-product scores, watched for sudden drops against an adaptive baseline, and
reported on through dashboard-style queries.

Sub-packages:

* ``functions`` -- column expressions: exact rounding, weights, severity, JSON rules.
* ``sources``   -- reading and decoding the topic, stored tables and sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks (batching, scoring,
  running totals, drop detection, summaries).
* ``plans``     -- ready-made jobs over a folder of tables, one per report or job.
* ``streaming`` -- the same jobs as checkpointed Structured Streaming queries.
"""

from plaudit.settings import DetectorSettings, WeightSettings, ScoringSettings

__all__ = ["DetectorSettings", "WeightSettings", "ScoringSettings"]
