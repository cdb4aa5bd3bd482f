from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm import exact_dedup
from textkin.llm.exact_dedup import HashIndex, find_exact_duplicates
from textkin.sources.files import Location


def test_handles_ties_and_duplicate_ids(spark):
    docs = [
        document(7, "a b"),
        document(3, "a\tb"),
        document(1, "ab"),
        document(None, "a b"),
        document(3, "other"),
    ]
    docs += [
        document(3, "a\nb"),
        document(None, None),
        document(None, None),
        document(4, "a b"),
    ]
    assert_rows(
        find_exact_duplicates(frame(spark, docs)), brute_force.exact_duplicates(docs)
    )


def test_resolves_hash_collisions_including_hot_keys(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(exact_dedup, "HOT_KEY_ROWS", 30)
    docs = make_documents(
        [generate_text(n % 25, 5) + " " * (n % 4) for n in range(50)] + ["hot"] * 40
    )
    index = HashIndex(
        Location(spark, tmp_path),
        hash_key=lambda text: F.shiftleft(F.crc32(text), 62),
        bucket_bytes=800,
    )
    assert_rows(index.add(frame(spark, docs)), brute_force.exact_duplicates(docs))
    assert index.entries().agg(F.count("*"), F.count_distinct("key")).first() == (26, 4)


def test_directory_doubles_and_batch_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index() -> HashIndex:
        return HashIndex(Location(spark, tmp_path), bucket_bytes=1500)

    docs = make_documents(generate_text(n % 150, 5) for n in range(200))
    open_index().add(frame(spark, docs[:8]))
    assert open_index().directory().depth == 0
    expected = [row for row in brute_force.exact_duplicates(docs) if row[0] >= 8]
    assert_rows(open_index().add(frame(spark, docs[8:])), expected)

    directory = open_index().directory()
    entries = open_index().entries()
    assert sorted(row.slot for row in directory.slots.collect()) == list(
        range(2**directory.depth)
    )
    assert directory.slots.select("local_depth").distinct().count() > 1
    assert (
        max(
            size
            for _, size in entries.groupBy("bucket")
            .agg(F.expr("sum(n_bytes + 100)"))
            .collect()
        )
        <= 1500
    )

    longer_duplicate = document(900, docs[3][1] + " ")
    assert_rows(
        open_index().add(frame(spark, [longer_duplicate])), [(900, 900, 3, True)]
    )
    assert (
        open_index()
        .directory()
        .buckets.filter("version = 'v00003'")
        .select("bucket")
        .distinct()
        .count()
        == 1
    )
    assert open_index().entries().agg(F.count("*"), F.sum("group_size")).first() == (
        150,
        201,
    )
