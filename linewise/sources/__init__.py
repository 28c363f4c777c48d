"""Readers: input tables, landed text files and generated collections."""

from linewise.sources.collections import create_range, mixed_collection, seed_message
from linewise.sources.tables import SCHEMAS, read_table, stream_table
from linewise.sources.text import read_text_lines, stream_text_lines

__all__ = [
    "SCHEMAS",
    "create_range",
    "mixed_collection",
    "read_table",
    "read_text_lines",
    "seed_message",
    "stream_table",
    "stream_text_lines",
]
