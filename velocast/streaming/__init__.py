"""Structured Streaming jobs over the landed feed: parsing, rejects, running
counts, de-duplication, scoring and database appends, all restartable from a
checkpoint without loss or repeats."""
