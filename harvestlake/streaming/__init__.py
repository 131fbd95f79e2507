"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch. Sinks are exactly-once: the built-in
file sink logs committed files, and ``foreachBatch`` sinks write each batch
to a folder named by its batch id with overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""
