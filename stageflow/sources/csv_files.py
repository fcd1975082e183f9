"""Reading clinical CSV exports from storage.

An export's first record holds group names and its second the column names,
which may span lines (quoted line breaks), carry padding, contain dots, or
repeat. Two readers:

* `read_csv` — files that share one layout become one all-text table named by
  the header record (trimmed, repeats made unique), for bulk cleaning and
  scoring. Spark's CSV reader parses them (`multiLine`, so each file is read by
  one task); row order within a file is kept with an ordinal per file.
* `read_csv_folder` — a landing folder of exports whose layouts differ becomes
  the uploads table shape (`upload_id`, `file_name`, `body`), so every upload
  job (audit, parse, number, score) applies to it unchanged.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.operators.clean import trimmed_names, unique_names

MAX_COLUMNS = 5000
_FILE = "_file"
_POS = "_pos"


class HeaderMismatchError(ValueError):
    """Raised when files read as one table do not share the same header record."""


def read_csv(spark: SparkSession, path: str, header_record: int = 2, glob: str | None = None,
             keep_source: bool = False) -> DataFrame:
    """Read CSV exports sharing one layout into an all-text table named by the header record.

    Records before `header_record` are skipped; names are trimmed at both ends
    and repeats become `name.1`, `name.2`. Files whose header differs from the
    first file's are rejected, since columns bind by position. With
    `keep_source`, `_file` (path) and `_row` (1-based data record in the file)
    are kept.
    """
    reader = spark.read.option("multiLine", True).option("header", False).option("escape", '"') \
        .option("inferSchema", False).option("mode", "PERMISSIVE")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Spark would take the width from the first record, which may be narrower than the header.
    first = reader.schema(_text_columns(MAX_COLUMNS)).csv(_first_file(spark, path, glob)).limit(header_record).collect()
    width = _width(first[-1]) if first else 1
    # One column more shows headers of other files that are wider.
    raw = reader.schema(_text_columns(width + 1)).csv(path)
    fields = raw.columns
    tagged = raw.select(*fields, F.col("_metadata.file_path").alias(_FILE)).withColumn(
        "_id", F.monotonically_increasing_id())
    numbered = tagged.withColumn(_POS, F.row_number().over(Window.partitionBy(_FILE).orderBy("_id")))
    headers = numbered.filter(F.col(_POS) == header_record).select(_FILE, F.array(*fields).alias("h"))
    # One header row per file reaches the driver; data rows never do.
    distinct = headers.select("h").distinct().limit(2).collect()
    if not distinct:
        raise HeaderMismatchError(f"no header record found under {path}")
    if len(distinct) > 1:
        raise HeaderMismatchError(f"files under {path} do not share one header record")
    names = unique_names(trimmed_names([n if n is not None else "" for n in distinct[0]["h"]]))
    while names and names[-1] == "" and len(names) > 1:
        names.pop()
    data = numbered.filter(F.col(_POS) > header_record)
    out = data.select(*[F.col(f).alias(n) for f, n in zip(fields, names)],
                      F.col(_FILE), (F.col(_POS) - header_record).cast("long").alias("_row"))
    return out if keep_source else out.drop(_FILE, "_row")


def read_csv_folder(spark: SparkSession, path: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """A folder of CSV exports as the uploads table shape: one row per file with its whole text.

    `upload_id` is a stable hash of the file path; `file_name` is the path.
    """
    files = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(path, wholetext=True))
    return files.select(F.xxhash64(F.col("_metadata.file_path")).alias("upload_id"),
                        F.lit(None).cast("string").alias("site_code"),
                        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def _width(header: Row) -> int:
    """Number of columns that a header record, read as MAX_COLUMNS columns, names."""
    if header[-1] is not None:
        raise HeaderMismatchError(f"the header record has {MAX_COLUMNS} columns or more; exports this wide can't be read")
    return max((i for i, v in enumerate(header) if v is not None), default=0) + 1


def _text_columns(n: int) -> str:
    return ", ".join(f"`_c{i}` STRING" for i in range(n))


def _first_file(spark: SparkSession, path: str, glob: str | None = None) -> str:
    """The first data file (by name) under `path`, or `path` itself when it is a file."""
    return _data_files(spark, path, glob)[0]


def _data_files(spark: SparkSession, path: str, glob: str | None = None) -> list[str]:
    """Data files under `path` by name, or `path` itself when it is a file."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    names = sorted(str(st.getPath().toString()) for st in fs.listStatus(p)
                   if st.isFile() and not st.getPath().getName().startswith(("_", "."))
                   and (glob is None or fnmatch(st.getPath().getName(), glob)))
    if not names:
        raise HeaderMismatchError(f"no files under {path}")
    return names


def read_csv_lines(spark: SparkSession, path: str, data_pattern: str, header_record: int = 2) -> DataFrame:
    """Read large exports whose data records are single lines, split across many tasks.

    `read_csv` parses each file in one task because quoted line breaks (in the
    header) make files unsplittable. When every data record sits on one line,
    the header is taken from the start of each file (one short read per file; files
    that differ in it are rejected), and the data lines are read in line mode (files split into blocks) and kept when their
    text matches `data_pattern` (for example `^[A-Za-z]+[0-9]+,` for lines
    starting with a participant code). Comment, blank and trailer lines fail the
    pattern and are dropped.
    """
    reader = spark.read.option("multiLine", True).option("header", False).option("escape", '"').schema(_text_columns(MAX_COLUMNS))
    heads = [reader.csv(file).limit(header_record).collect() for file in _data_files(spark, path)]
    if any(len(h) < header_record for h in heads):
        raise HeaderMismatchError(f"no header record found in a file under {path}")
    if any(h[-1] != heads[0][-1] for h in heads):
        raise HeaderMismatchError(f"files under {path} do not share one header record")
    width = _width(heads[0][-1])
    names = unique_names(trimmed_names([n if n is not None else "" for n in heads[0][-1][:width]]))
    lines = spark.read.option("header", False).option("escape", '"').option("mode", "PERMISSIVE").schema(
        ", ".join(f"`_c{i}` STRING" for i in range(len(names)))).csv(path)
    text = F.concat_ws(",", *[F.coalesce(F.col(f"_c{i}"), F.lit("")) for i in range(len(names))])
    return lines.filter(text.rlike(data_pattern)).toDF(*names)
