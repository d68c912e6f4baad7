"""Allow or block URLs by rules for hosts and paths.

The rules are one file: 64-bit hashes in order, and the rules' text.  Tasks map
it into memory, look up every host suffix and path start of their URLs by
binary search, and compare the text of what they find, as hashes can collide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.files import file_system
from spotgrid.llm.rows import spare_name
from spotgrid.session import scratch_path, ship_package

MOST_BYTES = 2 << 30  # of an index, which every executor fetches


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlRules:
    """Rules in a file made by :meth:`dump`, mapped into memory."""

    def __init__(self, file: str) -> None:
        n, self.longest, lengths = np.fromfile(file, np.int64, 3).tolist()
        self.lengths = np.fromfile(file, np.int64, lengths, offset=24).tolist()
        at = 24 + 8 * lengths
        self.keys = np.memmap(file, np.uint64, "r", at, (n,)) if n else np.zeros(0, np.uint64)
        self.ends = np.fromfile(file, np.int64, n + 1, offset=at + 8 * n)
        self.text = np.memmap(file, np.uint8, "r", at + 16 * n + 8)

    @staticmethod
    def dump(rules: list[tuple[str, str, str]]) -> bytes:
        """The index of ``(verdict, host, path)`` rules; of equal hosts and paths the last verdict counts."""
        texts = {(host + path).encode(): verdict for verdict, host, path in rules}
        lengths = sorted({len(path.encode()) for _, _, path in rules})
        keyed = sorted((xxhash.xxh64_intdigest(t), t) for t in texts)
        stored = [texts[t][0].encode() + t for _, t in keyed]
        ends = np.cumsum([0, *map(len, stored)], dtype=np.int64)
        longest = max((len(host.encode()) for _, host, _ in rules), default=0)
        numbers = np.array([len(keyed), longest, len(lengths), *lengths], np.int64).tobytes()
        data = numbers + np.array([k for k, _ in keyed], np.uint64).tobytes() + ends.tobytes() + b"".join(stored) + b"\0"
        if len(data) > MOST_BYTES:
            raise ValueError(f"the rules take {len(data)} bytes; at most {MOST_BYTES} go to every executor")
        return data

    def match(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule of every URL and its verdict, None where no rule fits."""
        owners, tried = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            name, start = host.encode(), path.encode()
            if len(name) > self.longest:  # no rule has a longer host, so only its last labels can fit
                name = name[-self.longest - 1 :].partition(b".")[2]
            while name:
                for n in self.lengths:
                    if n <= len(start):
                        owners.append(i)
                        tried.append(name + start[:n])
                name = name.partition(b".")[2]
        keys = np.array([xxhash.xxh64_intdigest(t) for t in tried], np.uint64)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        for hit in np.flatnonzero(high > low).tolist():
            i, text = owners[hit], tried[hit]
            for place in range(low[hit], high[hit]):
                stored = self.text[self.ends[place] : self.ends[place + 1]].tobytes()
                if stored[1:] == text and len(text) > len((rules[i] or "").encode()):
                    rules[i], verdicts[i] = text.decode(), "allow" if stored[:1] == b"a" else "block"
        return rules, verdicts


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the
    URL's path starts with the rule's.  The longest decides; without one the
    verdict is ``default`` and the rule null.  Null URLs and those without
    ``://`` have an empty host and path.  Columns of these names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    name = f"url-rules-{uuid4().hex}"
    folder = scratch_path(spark, "urls")
    store, inner = file_system(folder)
    store.create_dir(inner)
    with store.open_output_stream(f"{inner}/{name}") as out:
        out.write(UrlRules.dump(list(rules)))
    spark.sparkContext.addFile(f"{folder}/{name}")
    kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = UrlRules(SparkFiles.get(name))
        for hosts, paths in batches:
            found, verdicts = index.match(hosts.to_pylist(), paths.to_pylist())
            yield pa.array([{"rule": r, "verdict": v or default} for r, v in zip(found, verdicts)], kind)

    url, new = F.col(url_col), ("host", "path", "rule", "verdict")
    kept = [pages[c] for c in pages.columns if c not in new]
    split = pages.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"))
    judged = spare_name(split, "judged")
    return split.withColumn(judged, judge("host", "path")).select(*split.columns, f"{judged}.*")
