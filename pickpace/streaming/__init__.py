"""Streaming jobs that incrementally update tables from the change feeds.

Each job has a ``start_..._stream`` function, which starts a query on any stream of feed rows, and a ``stream_...``
function, which replays an extract through it and returns the stored result. Rows arrive up to a month late and must
not be dropped, so no job sets a watermark.
"""
