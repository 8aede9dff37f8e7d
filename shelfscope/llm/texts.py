"""Apply a text function to every document of a table, in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def unused_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added while one of the columns has it, in whatever case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_text(
    docs: DataFrame,
    build: Callable[[], Callable[[list[str]], Iterable[tuple]]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One row per document: the ``keep`` columns, then what the text function returns.

    ``build`` makes the text function once per task. The function takes a batch
    of texts and gives a tuple for each; ``fields`` is the schema of a tuple. A null text is passed as an empty one. Other columns of
    ``docs`` are not read, so their names cannot clash with the results.
    """
    source = docs.select(*keep, "text")
    made = StructType.fromDDL(fields)
    schema = StructType([*source.schema.fields[:-1], *made.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            rows = list(function([text or "" for text in batch.column(len(keep)).to_pylist()]))
            columns = zip(*rows) if rows else [()] * len(made)
            arrays = [pa.array(values, arrow.field(len(keep) + i).type) for i, values in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names=arrow.names)

    return source.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, build: Callable[[], Callable[[list[str]], Iterable[bool]]]) -> DataFrame:
    """The documents whose text passes, with all their columns; a null text is judged as an empty one."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = build()
        for batch in batches:
            verdicts = list(passes([text or "" for text in batch.column(at).to_pylist()]))
            yield batch.filter(pa.array(verdicts, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
