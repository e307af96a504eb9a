"""Streaming jobs.

Each job takes a streaming DataFrame and an output directory, starts, and returns a ``RunningJob``.
When restarted on the same directory, it resumes from its checkpoint without double counting.

There are no watermarks, because corrections must be applied however late they arrive. State
therefore grows with the feed, and is kept on disk in RocksDB unless the session configures another
state store.
"""
