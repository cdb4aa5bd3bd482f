import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm.token_files import SequenceLayout, TokenFiles
from textkin.sources.files import Location

DOCS = [
    *make_documents(generate_text(n, n * 7 % 40) for n in range(40))[::-1],
    document(40, None),
]


@pytest.mark.parametrize(
    "layout", [SequenceLayout(2, 8, 3), SequenceLayout(70_000, 1, 16)]
)
def test_tokens_round_trip_across_multiple_files(
    spark, tmp_path, vocabularies, many_partitions, layout
):
    token_files = TokenFiles(Location(spark, tmp_path / "a folder"))
    token_files.write(frame(spark, DOCS), layout)
    # Simulate an orphaned file left by a failed task.
    (tmp_path / "a folder" / "data" / "000000-stray.arrow").write_bytes(b"cut off")

    token_stream, expected = [], []
    for doc_id, text, *_ in sorted(DOCS):
        ids = [*brute_force.token_ids(text), layout.end_id]
        expected.append((doc_id, len(token_stream), len(ids), brute_force.packed(ids)))
        token_stream += ids
    assert token_files.files().count() > 1
    assert_rows(token_files.documents(), expected)

    sequences = token_files.sequences()
    assert {len(array) for sequence in sequences for array in sequence} == {
        layout.sequence_length
    }
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == token_stream


def test_sequence_is_zero_copy_view_of_file(spark, tmp_path, vocabularies):
    token_files = TokenFiles(Location(spark, tmp_path))
    token_files.write(frame(spark, DOCS), SequenceLayout(2, 64, 4))
    sequences = token_files.sequences()
    allocated_before = pa.total_allocated_bytes()
    ids, mask = sequences[len(sequences) // 2]
    assert ids.to_numpy(zero_copy_only=True).dtype == "uint16" and mask.true_count == 64
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not ids.buffers()[1].is_mutable
    )


def test_rows_with_duplicate_ids_get_distinct_offsets(spark, tmp_path, vocabularies):
    token_files = TokenFiles(Location(spark, tmp_path))
    token_files.write(
        frame(
            spark,
            [document(None, "c"), document(1, "a"), document(1, "b"), document(1, "a")],
        ),
        SequenceLayout(2),
    )
    assert_rows(
        token_files.documents(), [(1, 0, 2), (1, 2, 2), (1, 4, 2), (None, 6, 2)]
    )
