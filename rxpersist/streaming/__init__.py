"""Structured Streaming jobs that keep fill-derived tables current.

Input is a stream of raw dispensing rows (any source: files, a message bus)
arriving roughly in ``recorded_at`` order, with copies and corrections.
Sinks are merge-on-read tables (``changelog``): every micro-batch appends
the rows it changed under its batch id, ``compact`` folds the log into a
base snapshot now and then, and readers upsert by key -- the latest row(s)
per key win.  A replayed batch overwrites its own folder, so a restart from
the checkpoint neither loses nor duplicates rows.
"""
