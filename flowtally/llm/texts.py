"""Helpers shared by the text operators: word splitting and row-wise text functions.

Texts reach Python as UTF-8 bytes. The bytes methods ``lower`` and ``split``
then mean exactly what the operators promise: only A-Z change, and words end
only at space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def text_function(make: Callable[[], Callable[[bytes], object]], result: str | DataType) -> Callable[[Column], Column]:
    """A column function that applies ``make()`` to each text; null counts as empty.

    ``make`` runs once per task, so it can build lookup tables. Rows pass in
    Arrow batches and are handled one at a time. The function is marked
    nondeterministic only so that Spark never moves a filter on its result
    below it and computes it twice.
    """
    kind = StructType.fromDDL(result) if isinstance(result, str) else result
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        handle = make()
        for batch in batches:
            yield pa.array((handle(value.as_py() or b"") for value in batch), type=arrow_kind, size=len(batch))

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    function = arrow_udf(apply, kind).asNondeterministic()
    return lambda text: function(text.cast("binary"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keep_where(df: DataFrame, result: Column, test: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` whose computed ``result`` passes ``test``, with unchanged columns."""
    name = free_name(df, "result")
    return df.withColumn(name, result).where(test(F.col(name))).drop(name)
