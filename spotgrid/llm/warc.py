"""Write web pages as WARC archives and read archives as a Spark data source.

``spark.read.format("warc")`` gives one row per record.  Filters on header
columns are applied to the headers, and the reader steps over the payloads of
records that they exclude, or of all if ``payload`` is not in the schema.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from spotgrid.functions.plan import broadcast_if_small, materialize
from spotgrid.llm.files import file_system
from spotgrid.session import ship_package

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
_HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
_PARTITION_BYTES, _BATCH_BYTES = 64 << 20, 8 << 20
MIN_REVISIT_BYTES = 100
_END = "\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; line ends in a value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_END)), F.lit(""))


def write_pages(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> None:
    """Write a record per page below ``path``, a folder that does not exist yet.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the smallest
    id becomes a response, the others revisits without a payload that refer to
    it.  Shorter pages are all responses, as are pages without an id that have
    no equal with one.  Null html is an empty payload.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    records = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("bytes"),
    )
    equal = records.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
    equal = equal.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    firsts = broadcast_if_small(materialize(equal.select("digest", "first"), "payloads"))
    rows = records.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(_END * 2),
    )
    length = F.octet_length(head) + F.when(revisit, 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name("id")),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, name("first"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", length.cast("string")),
        F.lit(_END), head, F.when(revisit, "").otherwise(F.col("html")),
    )
    # Two line ends close a record, so records are the lines of a text file that ends its lines so.
    rows.select(record.alias("value")).write.option("lineSep", _END * 2).text(path)


class _Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


def _fits(header: dict[str, str], filters: list[Filter]) -> bool:
    for f in filters:
        value = header.get(_HEADERS[f.attribute[0]])
        if value is None or not (
            value == f.value if isinstance(f, EqualTo)
            else value in f.value if isinstance(f, In) else value.startswith(f.value)
        ):
            return False
    return True


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together."""
        store, inner = file_system(self.path)
        found = store.get_file_info(fs.FileSelector(inner, recursive=True))
        groups, room = [], 0
        for info in sorted(found, key=lambda x: x.path):
            if info.type != fs.FileType.File or info.base_name[0] in "_.":
                continue
            if not groups or info.size > room:
                groups.append([])
                room = _PARTITION_BYTES
            groups[-1].append(info.path)
            room -= info.size
        return [_Files(g) for g in groups] or [_Files([])]

    def _records(self, file: io.BufferedIOBase) -> Iterator[dict]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record at byte {file.tell() - len(line)}")
            header = _headers(file)
            end = file.tell() + int(header["content-length"])
            if _fits(header, self.filters):
                row = {c: header.get(h) for c, h in _HEADERS.items()}
                if header.get("content-type", "").startswith("application/http") and {"payload", "payload_length"} & {*self.columns}:
                    file.readline()
                    row["payload_length"] = int(_headers(file).get("content-length", end - file.tell()))
                else:
                    row["payload_length"] = end - file.tell()
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"] = file.read(end - file.tell())
                yield row
            file.seek(end)

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 16) as stored:
                # A gzip stream seeks ahead by reading.
                for row in self._records(gzip.GzipFile(fileobj=stored) if path.endswith(".gz") else stored):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, names in lower case."""
    header = {}
    while line := file.readline().strip():
        key, _, value = line.decode("utf-8", "replace").partition(":")
        header[key.strip().lower()] = value.strip()
    return header


class WarcDataSource(DataSource):
    """WARC files below ``path``; those that end in ``.gz`` are read through gzip."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records below ``path`` with the columns of ``schema``, some or all of ``SCHEMA``.

    ``payload`` is null for revisits; ``payload_length`` is the length of what
    they refer to.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(schema).load(path)
