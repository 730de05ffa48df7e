"""Structured Streaming jobs that incrementally update warehouse tables.

Each `*_writer` function takes streaming DataFrames from any source and returns a writer that is ready
for a trigger and `start()`. The `stream_*` jobs replay raw tables through those writers, restarting the
query partway through. No job uses a watermark, so late-arriving rows are never dropped.
"""
