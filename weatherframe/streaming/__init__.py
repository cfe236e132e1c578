"""Structured Streaming jobs.

Each job takes streaming DataFrames and an ``Output`` and returns a ``DataStreamWriter``; the
caller sets a trigger and starts it. Checkpoints are stored under the output directory, so a
restarted job resumes where it stopped.

Late rows are never dropped, so there are no watermarks. Unbounded state is therefore kept in
partitioned tables instead of the state store, and each micro-batch writes only the rows for
affected keys. Replays are safe because each such write is either idempotent or records its batch
ID so that an already committed batch is skipped.
"""
