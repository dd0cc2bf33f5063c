"""Streaming jobs that incrementally update tables as sales and workbooks arrive.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets a trigger and starts it. A
restarted job resumes from its checkpoint, and every batch is applied to its tables exactly once.
"""
