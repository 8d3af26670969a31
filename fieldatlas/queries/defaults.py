"""Default arguments for the built-in queries."""

from datetime import date

# Fixed rather than read from the system clock, so that query results are deterministic.
RUN_TIME = "2026-01-01T00:00:00.000000+00:00"

# JSON Lines output repeats a field name's seen-in lists on every row, which zstd compresses well.
JSONL_COMPRESSION = "zstd"

PROJECT = "harbor"
MODEL = "harbor_core"
EXPLORE = "shipments"

# Train/test cutoff: suggestions are trained on queries before this date; the rest are held out.
LEARN_BEFORE = date(2025, 12, 15)
