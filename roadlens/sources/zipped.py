"""Reading extract tables straight from zipped CSV archives, without extracting them.

Spark lists the archives (``binaryFile`` with only the path column selected,
so no archive content is loaded by the listing).  A first ``mapInPandas``
pass opens each archive's central directory and emits one row per member
whose file name matches the table's pattern; directory entries and other
members are skipped.  The member rows are spread over tasks, so the members
of one large archive are read in parallel.  A second pass streams each member
through Arrow's CSV parser (quoted commas, doubled quotes and line breaks
handled), which reads only the wanted columns, a few megabytes at a time.
"""

from __future__ import annotations

import csv
import fnmatch
import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow as pa
from pyarrow import csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import functions as F

# Functions of this module run on executors (batches of rows); shipping them by
# value means executors need pandas and pyarrow, not an installed copy of this package.
register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 1 << 23  # parsed at once; no record may be longer than two of these


def _open(path: str):
    """A seekable binary file for a local or remote path."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _member_lister(pattern: str):
    def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path in batch["path"]:
                with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        if fnmatch.fnmatchcase(posixpath.basename(info.filename).lower(), pattern.lower()):
                            rows.append((path, info.filename, info.file_size))
            yield pd.DataFrame(rows, columns=["path", "member", "size"])

    return list_members


def _records(path: str, member: str, encoding: str) -> Iterator[list[str]]:
    """The member's records, header first; blank lines are no records, and a byte-order mark is skipped."""
    with _open(path) as handle, zipfile.ZipFile(handle) as archive, archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig" if encoding == "utf-8" else encoding, newline="")
        yield from (record for record in csv.reader(text) if record)


def _header_reader(encoding: str):
    def read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, member in zip(batch["path"], batch["member"]):
                names = [name.strip().lower() for name in next(_records(path, member, encoding), [])]
                yield pd.DataFrame({"place": range(len(names)), "name": names})

    return read_headers


def _member_reader(columns: Sequence[str], encoding: str):
    wanted = [c.lower() for c in columns]

    def texts(values: Sequence[Sequence[str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], wanted)

    def read_member(path: str, member: str) -> Iterator[pa.RecordBatch]:
        header = next(_records(path, member, encoding), [])
        if not header:
            return
        names = [name.strip().lower() for name in header]
        if missing := [c for c in wanted if c not in names]:
            raise ValueError(f"{member} in {path} lacks the columns {', '.join(missing)}")
        picks = [names.index(c) for c in wanted]
        uneven: list[str] = []  # records with too few or too many fields, which Arrow turns down

        def put_aside(row: pacsv.InvalidRow) -> str:
            uneven.append(row.text)
            return "skip"

        # Columns go by their place, as headers may repeat a name or differ in case.
        places = [f"{i} {name}" for i, name in enumerate(names)]
        with _open(path) as handle, zipfile.ZipFile(handle) as archive, archive.open(member) as raw:
            try:
                reader = pacsv.open_csv(
                    raw,
                    pacsv.ReadOptions(use_threads=False, block_size=_BLOCK_BYTES, column_names=places, encoding=encoding),
                    pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=put_aside),
                    pacsv.ConvertOptions(
                        column_types=dict.fromkeys(places, pa.string()),
                        include_columns=[places[i] for i in picks],
                        null_values=[""],
                        strings_can_be_null=True,
                    ),
                )
            except pa.ArrowInvalid as error:
                raise ValueError(f"{member} in {path} cannot be read: {error}") from error
            first = True
            for batch in reader:
                rows = batch.slice(1) if first and batch.num_rows else batch  # without the header
                first = first and not batch.num_rows
                yield pa.RecordBatch.from_arrays(rows.columns, wanted)
        found = [next(csv.reader(io.StringIO(text, newline=""))) for text in uneven]
        if found:
            yield texts([[(r[i] or None) if i < len(r) else None for r in found] for i in picks])

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member in zip(batch.column("path").to_pylist(), batch.column("member").to_pylist()):
                yield from read_member(path, member)

    return read_members


def read_zipped_csv(
    spark: SparkSession,
    archives: str,
    member_pattern: str,
    columns: Sequence[str] | None = None,
    archive_glob: str = "*.zip",
    encoding: str = "utf-8",
) -> DataFrame:
    """Rows of every archive member whose file name matches ``member_pattern``.

    ``archives`` is a folder (searched recursively) or glob of zip files;
    ``columns`` names the table's columns, matched to each member's header
    without regard to case; a member that lacks one is an error, while a record
    that is shorter than its header gets NULLs and a longer one loses the rest.  By default
    all columns that any header names are read, and every member must have
    them.  Every value is text; empty fields are NULL.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", archive_glob)
        .option("recursiveFileLookup", "true")
        .load(archives)
        .select("path")
    )
    members = paths.mapInPandas(_member_lister(member_pattern), "path string, member string, size long")
    # A given number keeps Spark from merging these few bytes, and so all members, into one task.
    spread = members.repartition(max(1, members.count()))
    if columns is None:
        headers = members.mapInPandas(_header_reader(encoding), "place long, name string")
        # One row for each column of the table.
        found = headers.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()
        if not found:
            raise ValueError(f"no member {member_pattern} with a header under {archives}")
        columns = [r["name"] for r in found]
    schema = ", ".join(f"`{c.lower()}` string" for c in columns)
    return spread.mapInArrow(_member_reader(columns, encoding), schema)
