"""A two-level index from URLs to the byte ranges of their records.

Captures are sorted by SURT key, which starts with the reversed host, so a site and its subdomains are contiguous. Each
task writes its key range as CDXJ lines in independently compressed blocks, along with a sparse index of the first and
last key of each block. A lookup searches the sparse index and reads only the matching blocks.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from operator import itemgetter
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.llm.arrays import Batches, groups
from textkin.llm.frames import compact_write_conf
from textkin.llm.task_files import create_file, new_file_name, open_file
from textkin.llm.warc_records import compress, decompress, encode_target_uri
from textkin.operators.joins import max_tasks
from textkin.sources.files import Location
from textkin.sources.store import StoredTable

BLOCK_LINES = 1000

MatchScope = Literal["exact", "prefix", "domain"]

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(\d*))?([/?][^#]*)?(?:#.*)?"
)
_DEFAULT_PORTS = (None, "", "80", "443")
_PLACE = "filename string, offset long, length long"
# Keys contain only visible ASCII characters, which all sort between these two sentinels.
_BEFORE_ANY, _AFTER_ANY = "\x00", "\x7f"


def url_to_surt_key(url: str | None) -> str:
    """``http://www.Example.org:80/a?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``."""
    host, port, path_and_query = _URL.fullmatch(encode_target_uri(url).lower()).groups()
    path, _, query = (path_and_query or "").partition("?")
    surt_host = ",".join(reversed(host.split("."))) + (
        "" if port in _DEFAULT_PORTS else f":{port}"
    )
    return f"{surt_host}){path or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def get_key_ranges(url: str | None, scope: MatchScope) -> list[tuple[str, str]]:
    """Return the half-open key ranges that match the URL exactly, by prefix, or by domain (including subdomains)."""
    key = url_to_surt_key(url)
    if scope == "domain":
        surt_host = re.split("[:)]", key)[0]
        return [
            (surt_host + delimiter, surt_host + delimiter + _AFTER_ANY)
            for delimiter in "),:"
        ]
    return [(key, key + {"exact": _BEFORE_ANY, "prefix": _AFTER_ANY}[scope])]


class _IndexBlock(NamedTuple):
    first_key: str
    last_key: str
    offset: int
    length: int


def _find_overlapping_parts(parts: Sequence[tuple], low: str, high: str) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` tuples that may hold keys in ``[low, high)``."""
    return range(
        bisect_left(parts, low, key=itemgetter(1)),
        bisect_left(parts, high, key=itemgetter(0)),
    )


class CaptureIndex:
    """The index files in ``folder``, with a manifest table that lists their key ranges."""

    def __init__(self, folder: Location):
        self._data = folder / "data"
        self._table = StoredTable(folder / "files")

    def write(self, captures: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Write a new index version from rows of ``key``, ``timestamp``, ``filename``, ``offset`` and ``length``."""
        folder = self._data.qualified
        self._data.make_folder()
        line = F.concat_ws(
            " ", "key", "timestamp", F.to_json(F.struct("filename", "offset", "length"))
        ).alias("line")
        manifest = (
            captures.select(line)
            .orderBy("line")
            .mapInArrow(
                lambda batches: _write_index_file(batches, folder, block_lines),
                "first_key string, last_key string, name string",
            )
        )
        with compact_write_conf(captures.sparkSession):
            self._table.write(manifest)

    def find(self, urls: DataFrame, scope: MatchScope = "exact") -> DataFrame:
        """Return ``filename``, ``offset`` and ``length`` once for each capture matching any ``url`` within ``scope``.

        Only the manifest is sent to every task; it has at most one entry per shuffle partition of the write.
        """
        folder = self._data.qualified
        manifest = sorted(map(tuple, self._table.read().collect()))
        lookup_type = pa.struct(
            {"file": pa.int64(), "low": pa.string(), "high": pa.string()}
        )

        def route_to_files(batches: Batches) -> Batches:
            for batch in batches:
                ranges = chain.from_iterable(
                    get_key_ranges(url, scope)
                    for url in batch["url"].unique().to_pylist()
                )
                lookups = [
                    (file_id, *bounds)
                    for bounds in set(ranges)
                    for file_id in _find_overlapping_parts(manifest, *bounds)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(lookups, lookup_type))

        def search_files(batches: Batches) -> Batches:
            for lookups in groups(batches, "file"):
                first_batch = next(lookups)
                ranges = (
                    zip(batch["low"].to_pylist(), batch["high"].to_pylist())
                    for batch in chain([first_batch], lookups)
                )
                lines = search_index_file(
                    folder,
                    manifest[first_batch["file"][0].as_py()][2],
                    chain.from_iterable(ranges),
                )
                yield from (
                    pa.record_batch({"line": list(chunk)})
                    for chunk in batched(lines, BLOCK_LINES)
                )

        lookups = urls.select("url").mapInArrow(
            route_to_files, "file long, low string, high string"
        )
        lookups = lookups.repartition(
            max_tasks(urls.sparkSession), "file"
        ).sortWithinPartitions("file", "low")
        record_location = F.from_json(F.split("line", " ", 3)[2], _PLACE).alias("place")
        return (
            lookups.mapInArrow(search_files, "line string")
            .select(record_location)
            .select("place.*")
        )


def _parse_line_key(line: str) -> str:
    return line[: line.index(" ")]


def _write_index_file(batches: Batches, folder: str, block_lines: int) -> Batches:
    blocks = batched(
        chain.from_iterable(batch["line"].to_pylist() for batch in batches), block_lines
    )
    if (first_block := next(blocks, None)) is None:
        return
    name, sparse_index = new_file_name(""), []
    with create_file(folder, f"{name}.cdxj.gz") as file:
        for lines in chain([first_block], blocks):
            gzip_member = compress("".join(f"{line}\n" for line in lines).encode())
            sparse_index.append(
                _IndexBlock(
                    _parse_line_key(lines[0]),
                    _parse_line_key(lines[-1]),
                    file.tell(),
                    file.write(gzip_member),
                )
            )
    with create_file(folder, f"{name}.idx") as file:
        file.write(
            "".join(
                "\t".join(map(str, block)) + "\n" for block in sparse_index
            ).encode()
        )
    yield pa.record_batch(
        {
            "first_key": [sparse_index[0].first_key],
            "last_key": [sparse_index[-1].last_key],
            "name": [name],
        }
    )


def search_index_file(
    folder: str, name: str, ranges: Iterable[tuple[str, str]]
) -> Iterator[str]:
    """Yield the lines of one index file whose keys fall in any of the ranges, which must be sorted by lower bound."""
    with open_file(folder, f"{name}.idx") as file:
        entries = (line.split("\t") for line in file.read().decode().splitlines())
        sparse_index = [
            _IndexBlock(first, last, int(offset), int(length))
            for first, last, offset, length in entries
        ]

    with open_file(folder, f"{name}.cdxj.gz") as file:

        @lru_cache(maxsize=1)
        def read_block(block: _IndexBlock) -> list[str]:
            return (
                decompress(file.read_at(block.length, block.offset))
                .decode()
                .splitlines()
            )

        scanned_until = ""
        for low, high in ranges:
            low, scanned_until = max(low, scanned_until), max(high, scanned_until)
            for block_id in _find_overlapping_parts(sparse_index, low, high):
                lines = read_block(sparse_index[block_id])
                yield from lines[
                    bisect_left(lines, low, key=_parse_line_key) : bisect_left(
                        lines, high, key=_parse_line_key
                    )
                ]
