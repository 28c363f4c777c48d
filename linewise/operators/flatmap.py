"""User code that returns zero to many output rows per input row.

``flat_map_rows`` runs a plain Python function inside the tasks over Arrow
batches: for every input row it receives the selected values and returns
(or yields) any number of output tuples, or None for nothing.  Use it for
logic that built-in expressions cannot state; when an expression can, an
``explode`` of an array expression keeps the work in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

RowFn = Callable[..., Iterable[Sequence[Any]] | None]


def flat_map_rows(df: DataFrame, fn: RowFn, schema: str, *, inputs: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn(*inputs)`` to every row; emit ``*keep`` plus each returned tuple.

    ``schema`` is the DDL of the whole output, kept columns first.
    """
    cols = list(dict.fromkeys([*keep, *inputs]))
    made = T.StructType.fromDDL(schema).fields
    types = [to_arrow_type(f.dataType) for f in made[len(keep):]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            out: list[Sequence[Any]] = []
            args = zip(*[batch.column(c).to_pylist() for c in inputs]) if inputs else ((),) * len(batch)
            for row, values in enumerate(args):
                items = list(fn(*values) or ())
                rows += [row] * len(items)
                out += items
            # Kept columns never leave Arrow, so a nullable integer stays one.
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in keep]
            new = [pa.array([item[i] for item in out], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*kept, *new], names=[f.name for f in made])

    return df.select(*cols).mapInArrow(run, schema)


def tab_fields(line: str | None) -> Iterator[tuple[int, str]]:
    """Fields of a line split at TAB, as ``(idx, field)``.

    A trailing CR is removed from each piece; pieces that are empty after
    also removing spaces are dropped, but still count for ``idx``.
    """
    if line is None:
        return
    for idx, piece in enumerate(line.split("\t")):
        field = piece[:-1] if piece.endswith("\r") else piece
        if field.replace(" ", "") == "":
            continue
        yield idx, field
