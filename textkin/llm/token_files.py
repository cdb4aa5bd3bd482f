"""Token ids stored as Arrow IPC files of fixed-length sequences, for zero-copy random access during training.

Token ids are concatenated in ``doc_id`` order and packed into sequences. Each row of a file has:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list that is false only for the padding in the file's last sequence;
- ``documents``: the ``doc_id``, ``position`` and ``n_tokens`` of the documents that start in the sequence.

Every batch in a file except the last has the same number of rows, so a sequence can be located from its index.
"""

import os
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textkin.llm.arrays import (
    Batches,
    to_list_array,
    split_batches_by_size,
    sizes_to_offsets,
    pack_token_ids,
)
from textkin.llm.chunk_cache import TEXT_BATCH_BYTES, ChunkCache, read_tokenizer
from textkin.llm.frames import store, text_or_empty
from textkin.llm.task_files import create_file, new_file_name, open_file
from textkin.operators.joins import estimated_bytes, max_tasks
from textkin.operators.ranking import add_cumulative_sums
from textkin.sources.files import Location
from textkin.sources.scratch import scratch_scope
from textkin.sources.store import StoredTable

# Target on-disk size of the input documents per output file. Larger files have a higher chunk cache hit rate.
FILE_INPUT_BYTES = 128 << 20

_EMPTY_DOCUMENTS_BATCH = pa.record_batch(
    {name: pa.array([], pa.int64()) for name in ("doc_id", "position", "n_tokens")}
)


@dataclass(frozen=True)
class SequenceLayout:
    """The batch shape and the end-of-document token id, which also pads a file's last sequence."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 512

    def __post_init__(self):
        if self.end_id < 0 or min(self.sequence_length, self.batch_sequences) < 1:
            raise ValueError(
                "the end id must not be negative, and sequences and batches must not be empty"
            )


class TokenFiles:
    """A folder of token files and a manifest table that lists them in order. Each write creates a new version."""

    def __init__(self, folder: Location):
        self._data = folder / "data"
        self._table = StoredTable(folder / "files")

    def write(
        self, docs: DataFrame, layout: SequenceLayout, tokenizer: str | None = None
    ) -> None:
        """Encode each row's text with the ``tokenizers`` library, append the end id, and write the token ids.

        Null text produces only the end id. Null ids sort last, ties on id are broken by a hash of the text, and
        duplicate rows are all written. A long text spans as many sequences as needed. Other columns are ignored, and
        an empty input produces no files.
        """
        tokenizer_json = read_tokenizer(tokenizer)
        folder = self._data.qualified
        self._data.make_folder()
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        manifest = (
            texts.repartitionByRange(_estimate_file_count(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_token_file(
                    batches, folder, tokenizer_json, layout
                ),
                "number int, file string, n_tokens long",
            )
        )
        with scratch_scope(docs.sparkSession):
            files = add_cumulative_sums(
                store(manifest).withColumn("stop", F.col("n_tokens")),
                ["number"],
                ["stop"],
            )
            self._table.write(
                files.selectExpr("file", "stop - n_tokens AS start", "n_tokens"),
                layout=asdict(layout),
            )

    def files(self) -> DataFrame:
        """Return the manifest: each ``file`` with its ``n_tokens`` and ``start``, its global token offset."""
        return self._table.read()

    def documents(self) -> DataFrame:
        """Read back ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
        folder = self._data.qualified

        def read_partition(batches: Batches) -> Batches:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_file(folder, entry["file"]) as file:
                    yield from _read_documents(pa.ipc.open_file(file), entry["start"])

        files = self.files().repartition(max_tasks(self._data.spark), "file")
        return files.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )

    def sequences(self) -> "Sequences":
        """Return an indexable view of the sequences. It holds only the file list and needs no Spark session."""
        files = [
            tuple(row)
            for row in self.files()
            .orderBy("start")
            .select("file", "n_tokens")
            .collect()
        ]
        return Sequences(
            self._data.qualified,
            files,
            SequenceLayout(**self._table.latest().facts["layout"]),
        )


class Sequences(Sequence):
    """Random access to each sequence's token ids and attention mask. For local files, both are memory-mapped views."""

    def __init__(
        self, folder: str, files: Sequence[tuple[str, int]], layout: SequenceLayout
    ):
        self._folder = folder
        self._names = [name for name, _ in files]
        self._layout = layout
        self._firsts = sizes_to_offsets(
            np.array([-(-size // layout.sequence_length) for _, size in files], int)
        ).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        number = range(len(self))[number]
        file_index = bisect_right(self._firsts, number) - 1
        batch_index, row = divmod(
            number - self._firsts[file_index], self._layout.batch_sequences
        )
        with open_file(self._folder, self._names[file_index]) as file:
            batch = pa.ipc.open_file(file).get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


def _estimate_file_count(docs: DataFrame) -> int:
    count_by_size = min(
        estimated_bytes(docs) // FILE_INPUT_BYTES, max_tasks(docs.sparkSession)
    )
    return max(count_by_size, docs.sparkSession.sparkContext.defaultParallelism)


def _write_token_file(
    texts: Batches, folder: str, tokenizer_json: str, layout: SequenceLayout
) -> Batches:
    """Write one partition's documents to a single file and yield its manifest entry."""
    if (first_batch := next(texts, None)) is None:
        return
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode_chunks(chunks: Sequence[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    cache = ChunkCache(encode_chunks)
    file_name = new_file_name(".arrow")
    n_tokens = 0
    id_dtype = (
        np.uint16
        if max(*tokenizer.get_vocab().values(), layout.end_id) < 1 << 16
        else np.uint32
    )
    text_batches = split_batches_by_size(
        chain([first_batch], texts), "text", TEXT_BATCH_BYTES
    )
    batches = _pack_sequences(
        ((batch["doc_id"], cache.encode(batch["text"])) for batch in text_batches),
        layout,
        id_dtype,
    )
    first_batch = next(batches)
    with create_file(folder, file_name) as file, pa.ipc.new_file(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch(
        {"number": partition_id, "file": [file_name], "n_tokens": [n_tokens]}
    )


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    layout: SequenceLayout,
    id_dtype: type,
) -> Batches:
    """Concatenate the documents' token ids, yielding a batch of sequences whenever enough ids are buffered."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    buffer = np.zeros(0, id_dtype)
    documents = _EMPTY_DOCUMENTS_BATCH
    for doc_ids, token_ids in encoded:
        sizes = token_ids.value_lengths().to_numpy().astype(np.int64)
        new_documents = {
            "doc_id": doc_ids,
            "position": len(buffer) + sizes_to_offsets(sizes + 1)[:-1],
            "n_tokens": sizes + 1,
        }
        terminated_ids = np.insert(
            token_ids.flatten().to_numpy().astype(id_dtype),
            np.cumsum(sizes),
            layout.end_id,
        )
        buffer = np.concatenate([buffer, terminated_ids])
        documents = pa.concat_batches([documents, pa.record_batch(new_documents)])
        while len(buffer) >= tokens_per_batch:
            n_started = np.searchsorted(documents["position"], tokens_per_batch)
            yield _build_sequence_batch(
                buffer[:tokens_per_batch], documents[:n_started], layout
            )
            buffer = buffer[tokens_per_batch:]
            documents = _shift_positions(documents[n_started:], -tokens_per_batch)
    if len(buffer):
        yield _build_sequence_batch(buffer, documents, layout)


def _shift_positions(
    documents: pa.RecordBatch, offset: int | np.ndarray
) -> pa.RecordBatch:
    return documents.set_column(
        1, "position", pa.array(documents["position"].to_numpy() + offset)
    )


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.RecordBatch, layout: SequenceLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = 0, -len(ids) % length
    rows = documents["position"].to_numpy() // length
    offsets = sizes_to_offsets(np.bincount(rows, minlength=-(-len(ids) // length)))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding, constant_values=layout.end_id), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "documents": to_list_array(
                offsets, _shift_positions(documents, -rows * length).to_struct_array()
            ),
        }
    )


def _read_documents(reader: pa.ipc.RecordBatchFileReader, start: int) -> Batches:
    """Stream a file's documents, yielding each as soon as the batch containing its last token is read."""
    buffer = np.zeros(0, np.uint16)
    documents = _EMPTY_DOCUMENTS_BATCH
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        new_documents = pa.RecordBatch.from_struct_array(batch["documents"].flatten())
        row_starts = (
            batch["documents"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        documents = pa.concat_batches(
            [documents, _shift_positions(new_documents, len(buffer) + row_starts)]
        )
        buffer = np.concatenate(
            [
                buffer,
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten()),
            ]
        )

        offsets = np.append(
            0, documents["position"].to_numpy() + documents["n_tokens"].to_numpy()
        )
        offsets = offsets[offsets <= len(buffer)]
        n_complete, n_ids = len(offsets) - 1, offsets[-1]
        complete = _shift_positions(documents[:n_complete], start).rename_columns(
            {"position": "start"}
        )
        yield complete.append_column(
            "ids", pack_token_ids(to_list_array(offsets, buffer[:n_ids]))
        )
        buffer = buffer[n_ids:]
        documents = _shift_positions(documents[n_complete:], -n_ids)
        start = start + n_ids
