"""Parsing CSV files held as text in a table column (uploaded exports).

Spark's CSV reader needs files in storage, and `from_csv` parses a single
record with a fixed schema. An uploaded export is a whole file in one cell, with
quoted commas and line breaks, CRLF or LF line ends, and a varying number of
columns. One small Arrow UDF splits each file into records of text fields
with Python's `csv` module; everything after that (headers, filtering,
numbering, cleaning, scoring) is plain Spark on the resulting arrays.

Each file is parsed inside the task that reads its row, so the work is spread
over files and nothing is gathered on the driver.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors can run
# the parser without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
ARROW_TYPE = pa.list_(pa.list_(pa.string()))


def split_records(text: str | None) -> list[list[str]] | None:
    """All records of one CSV text as lists of fields (`"` quoting, doubled quotes, CR/LF line ends)."""
    if text is None:
        return None
    csv.field_size_limit(sys.maxsize)  # notes and unclosed quotes can make very long fields
    return list(csv.reader(io.StringIO(text, newline=""), strict=False))


def records_of(bodies: pa.Array) -> pa.Array:
    """The records of each CSV text. Fields are Python objects for one file at a time only, as these take many times its size."""
    return pa.concat_arrays([pa.array([], ARROW_TYPE), *(pa.array([split_records(b.as_py())], ARROW_TYPE) for b in bodies)])


@F.arrow_udf(RECORDS_TYPE)
def _csv_records(bodies: pa.Array) -> pa.Array:
    return records_of(bodies)


# Declared nondeterministic so the optimizer never copies the call into pushed-down
# filters (such as the non-empty check it infers for an explode), which would
# parse every file twice.
_parse_once = _csv_records.asNondeterministic()


def csv_records(body: str | Column) -> Column:
    """Column expression: the CSV text in `body` as an array of records, each an array of fields.

    Bodies reach Python in Arrow batches capped by
    `spark.sql.execution.arrow.maxBytesPerBatch` (64 MB by default), so large
    files do not pile up in one worker.
    """
    return _parse_once(F.col(body) if isinstance(body, str) else body)


def with_records(files: DataFrame, body: str, out: str) -> DataFrame:
    """`files` with the records of each CSV text as `out` in place of the text in `body`.

    Unlike `csv_records`, each file leaves the worker as soon as it is parsed, so the worker
    never holds the records of more than one.
    """
    keep = [f for f in files.schema.fields if f.name != body]
    names = [f.name for f in keep]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*[file[n] for n in names], pa.array([split_records(file[body][0].as_py())], ARROW_TYPE)], [*names, out])

    return files.mapInArrow(parsed, T.StructType([*keep, T.StructField(out, RECORDS_TYPE)]))
