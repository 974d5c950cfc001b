"""Structured Streaming jobs over raw website events and daily activity loads.

Every stream reads Parquet files as they land and writes through
``foreachBatch`` into logs that a replayed micro-batch does not write twice, so
together with the stream checkpoint a restart neither loses nor repeats rows.
Repeated deliveries are found among the stored rows of their day, whose files
alone are listed and read. Aggregates are kept as per-batch partial rows that
merge by min, max and sum; results are upserted per key by recomputing the
touched keys from the merged partials.
"""
