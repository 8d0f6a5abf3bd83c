"""Structured Streaming jobs over landed film records arriving as files.

Each micro-batch is reduced to one row per film: its first complete record in source
order and its counts of complete and incomplete copies. Readers merge these rows. Because
the choice is by source position, not arrival, a late record earlier in source order
replaces the chosen copy whenever it arrives. The checkpoint folder makes a stopped job
resume without losing or double-counting a row.
"""

from marquee.streaming.films import FilmStream, landing_stream

__all__ = ["FilmStream", "landing_stream"]
