"""Structured Streaming jobs: raw readings and landing files processed as they arrive.

Each job reads files as a stream and handles every micro-batch in
``foreachBatch`` with the same batch operators the daily jobs use, writing
to stored tables. Progress lives in the stream's checkpoint and in the
tables' own run logs, so a restart neither loses nor repeats work. Jobs run
with ``trigger(availableNow=True)``: they process what has arrived and stop.
"""
