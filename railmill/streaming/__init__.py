"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Feed rows can arrive days late and more than once, yet each must be counted exactly once. A
watermark would drop late rows, and state without one would grow unbounded. The jobs therefore keep
their deduplication state in tables partitioned by day and sorted by event time. A micro-batch reads
only the time ranges that its rows fall in, appends the new rows to the state and overwrites only
the day partitions whose results change, so its cost does not grow with history. These writes form
a single commit, and replaying a micro-batch is idempotent.

Each job takes ``output_dir``, which also holds its checkpoint; ``files_per_batch``, which limits
the micro-batch size; and ``every``, the trigger interval. Without ``every``, the job processes the
available files and returns the table. With an interval such as "1 minute", it runs until stopped.
"""
