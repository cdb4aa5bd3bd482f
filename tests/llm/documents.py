"""Small test tables. All texts, URLs and pages are synthetic."""

import random
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "document",
        "kept",
        "key",
        "content",
        "bucket",
        "node",
        "block",
        "host",
        "place",
        "others",
        "rank",
    ),
    *(
        "n_tokens",
        "ids",
        "spans",
        "digest",
        "payload",
        "page",
        "cell",
        "held_out",
        "removed_lines",
        "odd.name",
    ),
)


def generate_text(seed, n_words, sentence_words=8):
    """Generate sentences of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (position % sentence_words == 0)
        for position, word in enumerate(words, 1)
    )


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def document(doc_id, text, lang="en", source="site"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts, **columns):
    return [document(doc_id, text, **columns) for doc_id, text in enumerate(texts)]


def to_arrow_table(rows, schema=DOCUMENTS_SCHEMA):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def write_input_tables(folder, documents, pages):
    for name, table in {
        "documents": to_arrow_table(documents),
        "pages": to_arrow_table(pages, PAGES_SCHEMA),
    }.items():
        pq.write_table(with_conflicting_columns(table), Path(folder, f"{name}.parquet"))
    return str(folder)


def read_rows(folder, name="documents"):
    columns = {"documents": DOCUMENTS_SCHEMA, "pages": PAGES_SCHEMA}[name].names
    return [
        tuple(row.values())
        for row in pq.read_table(
            Path(folder, f"{name}.parquet"), columns=columns
        ).to_pylist()
    ]


def assert_rows(actual, expected):
    """Assert that the DataFrame's leading columns match the expected rows, ignoring row order."""
    n_columns = len(expected[0]) if expected else None
    actual_counts = Counter(repr(tuple(row)[:n_columns]) for row in actual.collect())
    expected_counts = Counter(map(repr, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"[
        :2000
    ]


def odd_documents():
    """Return edge cases: nulls in every column, empty and very long texts, duplicate texts, ties and duplicate rows."""
    base = generate_text("base", 120)
    passage = generate_text("passage", 96)
    long_text = generate_text("long", 40_000)
    return [
        *(
            document(
                100 + n,
                f"Share this page {n} | Home\n{generate_text(n, 40)}",
                source="portal",
            )
            for n in range(14)
        ),
        document(
            114,
            "SHARE this  page 7 | Home\n" + generate_text("depleted", 16),
            source="portal",
        ),
        document(1, base),
        document(2, base.replace(" ", " \t", 3)),
        document(3, base.replace(" ", "\n ", 3), "de"),
        document(4, mutate_text(base, 1, 1), None, None),
        document(5, base.upper(), "fr", "other"),
        document(
            6, f"{generate_text('before', 32)} {passage} {generate_text('after', 24)}"
        ),
        document(7, f"{generate_text('first', 48)}\n{passage}"),
        *[document(8, generate_text("repeated row", 90))] * 3,
        document(-9, None),
        document(10, ""),
        document(11, " \n\t\r\x0b\x0c "),
        document(12, "one"),
        document(13, "One two"),
        document(14, long_text),
        document(15, long_text[:9000] + " " + generate_text("tail", 30)),
        document(16, "x" * 70_000),
        document(17, "buy now " * 400),
        document(
            18, "a line of #*$%&|<> symbols\n\na line of #*$%&|<> symbols\n \n" * 6
        ),
        document(
            19,
            "É e\u0301 ΣΑΣ İ ß 日本語。次の文\u00a0no\u2009break 😀 \x00\x1c it's <|endoftext|> 12.5 "
            * 12,
        ),
        document(2**62, generate_text("large id", 30), source=None),
        document(None, base),
        (None, base, None, None, None),
    ]


def make_edge_case_pages():
    html = f"<html><body>{generate_text('page', 200)}</body></html>"
    return [
        (3, "https://www.example.org/a", html),
        (1, "http://example.org/a#top", html),
        (2, "http://user@Blog.Example.org:8080/b?y=1&x=2", html),
        (4, "http://example.org/a", "<p>é 日本語 😀</p>\r\n\r\nWARC/1.1\r\n"),
        (5, None, None),
        (6, "", ""),
        (7, "not a url\r\nWARC-Type: revisit", generate_text("long page", 50_000)),
        (8, "http://[::1]/é ü", "<p>twice</p>"),
        (8, "http://[::1]/é ü", "<p>twice</p>"),
        (9, "http://example.org/shared-id", "<p>one</p>"),
        (9, "http://example.org/shared-id", "<p>other</p>"),
        (None, "http://example.com/", html),
        (None, "http://example.com/own", "<p>no id</p>"),
    ]
