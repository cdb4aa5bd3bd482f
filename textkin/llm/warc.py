"""Web archives: WARC files with deduplicated payloads, read by byte range through a capture index."""

from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textkin.llm.arrays import Batches, split_batches_by_size, groups
from textkin.llm.capture_index import (
    BLOCK_LINES,
    CaptureIndex,
    MatchScope,
    url_to_surt_key,
)
from textkin.llm.frames import BATCH_BYTES, id_sort_fields, store
from textkin.llm.task_files import create_file, new_file_name, open_file
from textkin.llm.warc_records import (
    Page,
    build_capture_record,
    build_warcinfo_record,
    parse_record,
)
from textkin.operators.joins import max_tasks
from textkin.sources.files import Location
from textkin.sources.scratch import scratch_scope

# Requested records are grouped into byte ranges of this size within each file, and each group is read together.
READ_RANGE_BYTES = 4 << 20

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string, payload binary"
)


class WebArchive:
    """WARC files and their index, stored in ``folder``. Each write creates a new version of the archive."""

    def __init__(self, folder: Location):
        self._records = folder / "records"
        self.index = CaptureIndex(folder / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write one record for each row of ``page_id``, ``url`` and ``html``, and index the records.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written
        as a response record and the others as revisit records. Null ids sort last, ties on id are broken by URL, and
        duplicate rows produce duplicate records. Null HTML becomes an empty payload, and a null or empty URL is read
        back as null. Payloads are never truncated, other columns are ignored, and an empty input produces an empty
        archive.
        """
        folder = self._records.qualified
        timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
        self._records.make_folder()
        with scratch_scope(pages.sparkSession):
            captures = _with_originals(pages, min_revisit_bytes).mapInArrow(
                lambda batches: _write_warc_file(
                    batches, folder, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
                ),
                "key string, filename string, offset long, length long",
            )
            self.index.write(
                store(captures).withColumn(
                    "timestamp", F.lit(f"{timestamp:%Y%m%d%H%M%S}")
                ),
                block_lines,
            )

    def read(self, urls: DataFrame, scope: MatchScope = "exact") -> DataFrame:
        """Read each record matching any ``url`` under ``scope`` once, with the columns of ``warc_records.WarcRecord``."""
        folder = self._records.qualified
        schema = StructType.fromDDL(_RECORD_SCHEMA)
        record_struct = pa.struct(to_arrow_schema(schema))
        range_key = F.xxhash64("filename", F.expr(f"offset div {READ_RANGE_BYTES}"))
        captures = self.index.find(urls, scope).withColumn("stretch", range_key)
        captures = captures.repartition(
            max_tasks(urls.sparkSession), "stretch"
        ).sortWithinPartitions("stretch", "offset")
        return captures.mapInArrow(
            lambda batches: _read_records(batches, folder, record_struct), schema
        )

    def read_pages(self, urls: DataFrame, scope: MatchScope = "exact") -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` of the matching records, resolving revisits to the original payload."""
        records = store(self.read(urls, scope))
        revisits = records.where("record_type = 'revisit'").drop("payload")
        originals = self.read(
            revisits.select(F.col("refers_to_url").alias("url"))
        ).where("record_type = 'response'")
        payloads = store(
            originals.select("payload_digest", "payload").dropDuplicates(
                ["payload_digest"]
            )
        )
        resolved = records.where("record_type = 'response'").unionByName(
            revisits.join(payloads, "payload_digest")
        )
        return resolved.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and its ``original``, the page whose record stores that payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(*id_sort_fields("page_id"), "url").alias("page")
    rows = pages.select(
        page, payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest")
    )
    dedup_candidates = rows.where(F.length("payload") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("n_pages")
    )
    rows = rows.join(store(digest_groups.where("n_pages > 1")), "digest", "left")
    return rows.select(
        "page", "payload", F.coalesce("original", "page").alias("original")
    )


def _structs_to_pages(structs: pa.StructArray) -> list[Page]:
    return list(
        map(
            Page, structs.field("page_id").to_pylist(), structs.field("url").to_pylist()
        )
    )


def _write_warc_file(batches: Batches, folder: str, date: str) -> Batches:
    """Write one partition's pages to a single WARC file and yield the location of each record."""
    batches = split_batches_by_size(batches, "payload", BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = new_file_name(".warc.gz")
    with create_file(folder, file_name) as file:
        file.write(build_warcinfo_record(file_name, date))
        for batch in chain([first_batch], batches):
            captures = []
            for page, original, payload in zip(
                _structs_to_pages(batch["page"]),
                _structs_to_pages(batch["original"]),
                batch["payload"],
            ):
                offset, length = file.tell(), file.write(
                    build_capture_record(page, payload.as_py(), date, original)
                )
                captures.append(
                    {
                        "key": url_to_surt_key(page.url),
                        "filename": file_name,
                        "offset": offset,
                        "length": length,
                    }
                )
            yield pa.RecordBatch.from_pylist(captures)


def _read_records(
    batches: Batches, folder: str, record_struct: pa.StructType
) -> Batches:
    for captures in chain.from_iterable(groups(batches, "stretch")):
        records, n_bytes = [], 0
        with open_file(folder, captures["filename"][0].as_py()) as file:
            for offset, length in zip(
                captures["offset"].to_pylist(),
                captures["length"].to_pylist(),
                strict=True,
            ):
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, record_struct)
                    )
                    records, n_bytes = [], 0
                records.append(parse_record(file.read_at(length, offset)))
                n_bytes += len(records[-1].payload or b"")
        yield pa.RecordBatch.from_struct_array(pa.array(records, record_struct))
