"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, and returns a writer. Set a trigger on
it and pass it to ``batches.start``. The checkpoint is stored alongside the results and all writes
are idempotent, so a restarted job resumes where it stopped.

No job uses a watermark, so late data is never dropped.
"""
