from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm.line_quality import (
    QualityThresholds,
    clean_documents,
    evaluate_document_quality,
)

NAV_MENU_LINE = "Home | News | Page 1"


def test_removes_line_only_when_shared_by_enough_distinct_documents_per_host(
    spark, many_partitions
):
    above_limit = [
        document(
            n,
            f"{NAV_MENU_LINE}{n}\n\n{generate_text(n, 30)}\n{NAV_MENU_LINE.upper()}",
            source=None,
        )
        for n in range(11)
    ]
    within_limit = [
        document(20 + n, f"{NAV_MENU_LINE}\n{generate_text(20 + n, 30)}", source="few")
        for n in range(10)
    ]
    duplicates = [
        document(40 + n, within_limit[0][1], source="copies") for n in range(30)
    ]
    other_host_doc = document(0, above_limit[0][1], source="elsewhere")
    short_doc = document(
        99, f"{NAV_MENU_LINE}\n{generate_text('little', 19)}", source=None
    )

    cleaned_df = clean_documents(
        frame(
            spark,
            [
                *above_limit,
                above_limit[0],
                *within_limit,
                *duplicates,
                other_host_doc,
                short_doc,
            ],
        )
    )
    expected = [(n, f"\n{generate_text(n, 30)}") for n in (0, *range(11))] + [
        doc[:2] for doc in (*within_limit, *duplicates, other_host_doc)
    ]
    assert_rows(cleaned_df, expected)


def test_line_frequency_limit_scales_with_host_size_up_to_cap(spark):
    lines = ["x" * n_documents for n_documents in range(1, 9)]
    docs = [
        document(
            1000 * host_size + n,
            "\n".join([generate_text(1000 * host_size + n, 30), *lines[n:]]),
            source=str(host_size),
        )
        for host_size in (8, 40, 200)
        for n in range(host_size)
    ]
    quality_df = evaluate_document_quality(
        frame(spark, docs), limits=QualityThresholds(0.1, 2, 6)
    )
    assert_rows(quality_df, brute_force.line_quality(docs, 0.1, 2, 6))
    first_per_host_df = quality_df.filter("doc_id % 1000 = 0").select(
        "doc_id", "n_removed_words"
    )
    assert_rows(first_per_host_df, [(8000, 6), (40_000, 4), (200_000, 2)])


def test_word_count_and_repetition_rules_at_threshold_boundaries(spark):
    repeated_ngram = " ".join(f"w{n}" for n in range(9))
    texts = [
        generate_text(1, 19),
        generate_text(2, 20),
        *(
            f"{repeated_ngram} {generate_text(3, n)}\n{repeated_ngram}"
            for n in (41, 42)
        ),
    ]
    quality_df = evaluate_document_quality(frame(spark, make_documents(texts))).select(
        "doc_id", "n_words", "n_repeat_words", "kept"
    )
    assert_rows(
        quality_df,
        [(0, 19, 0, False), (1, 20, 0, True), (2, 59, 18, False), (3, 60, 18, True)],
    )
