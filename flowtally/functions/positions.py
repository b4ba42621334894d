"""Database log positions.

A change's place in the source database log is (log file number, offset in the
file, row index within the entry). File names end in ``.<digits>`` and the
number can pass 999999 (``mysql-bin.999999`` is followed by
``mysql-bin.1000000``), so positions compare as numbers, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def log_file_number(log_file: Column) -> Column:
    """Digits after the last '.' as a BIGINT, null when there are none or too many."""
    digits = F.regexp_extract(log_file, r"\.([0-9]+)$", 1)
    return digits.try_cast("bigint")
