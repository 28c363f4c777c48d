"""Structured Streaming jobs built from the batch operators.

Every job reads a file stream (a folder that files land in, or a table file),
keeps its progress in a checkpoint folder and writes to a sink that is safe
to replay: the exactly-once file sink for appended rows, per-batch folders
overwritten on replay, or versioned tables committed per batch id.  A stop
followed by a restart from the same checkpoint therefore neither loses nor
repeats input.
"""
