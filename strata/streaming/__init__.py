"""Structured Streaming versions of the traffic, word-count and feed-load jobs.

Every stream runs as ``foreachBatch`` over a file source. Each micro-batch writes its results
under ``batch_id=<id>`` with overwrite, so a batch that is replayed after a crash replaces its own
output instead of adding to it; together with the checkpointed offsets this gives exactly-once
results across stops and restarts. Aggregating streams store per-batch *partial* aggregates and
the running result is their sum: there is no state store to grow, and a late line simply adds to
the group it belongs to. ``compact`` adds up finished batches now and then.
"""

from strata.streaming.jobs import (
    compact, hourly_windows_stream, latest_partials, rating_feed_stream, running_hourly_windows,
    running_traffic_totals, running_word_counts, traffic_totals_stream, word_count_stream,
)

__all__ = [
    "compact", "hourly_windows_stream", "latest_partials", "rating_feed_stream", "running_hourly_windows",
    "running_traffic_totals", "running_word_counts", "traffic_totals_stream", "word_count_stream",
]
