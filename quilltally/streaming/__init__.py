"""Streaming jobs that incrementally update result tables as new files arrive.

Each job writes its tables and checkpoint to the store and resumes from that checkpoint when rerun
with the same store. Except in ``closed_days``, late-arriving rows are always included.
"""
