"""Reading and decoding the review topic, and the stored tables with their sinks."""
