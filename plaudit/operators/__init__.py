"""DataFrame -> DataFrame building blocks: batching and scoring, running totals,
drop detection, complaint summaries and the dashboard reports."""
