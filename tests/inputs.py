"""Input tables for the tests. All texts, ids and records are synthetic, and the malformed ones are intentional."""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from textkin.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# One day before the daylight saving transition in the test session's time zone.
BASE_TIMESTAMP = datetime(2024, 3, 9, 2, 30)

STOPWORDS = [
    ("the", "english"),
    ("the", "english"),
    ("of", "english"),
    ("was", "english"),
    ("w1", "tharnic"),
]
LEMMAS = [
    ("axes", "axis"),
    ("axes", "axe"),
    ("axe", "ax"),
    ("was", "wa"),
    ("ofs", "of"),
    ("w3", "w2"),
    ("w3", "w2"),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the tables, adding default stopwords and lemmas if absent. Omitted trailing columns are null."""
    for name, rows in {"stopwords": STOPWORDS, "lemmas": LEMMAS, **tables}.items():
        if name in tables or not (folder / f"{name}.parquet").exists():
            write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def generate_text(rng: random.Random, topic: object, n_words: int = 60) -> str:
    """Generate a random mix of topic-specific words, common words, stopwords and words that have lemmas."""
    common_words = [
        "the",
        "of",
        "was",
        "Axes",
        "axe",
        "ofs",
        *(f"w{rank}" for rank in range(150)),
    ]
    words = rng.choices(
        common_words,
        [1 / rank for rank in range(2, len(common_words) + 2)],
        k=n_words // 2,
    )
    words += [f"s{topic}x{rng.randrange(25)}" for _ in range(n_words - len(words))]
    return " ".join(rng.sample(words, n_words))


def mutate_text(rng: random.Random, text: str, mutation_rate: float) -> str:
    return " ".join(
        f"w{rng.randrange(150)}" if rng.random() < mutation_rate else word
        for word in text.split()
    )


def make_topic_corpus(n_topics: int, docs_per_topic: int) -> list[tuple]:
    """Generate documents with ids of the form ``<topic>-<index>``."""
    rng = random.Random(n_topics)
    doc_keys = product(range(n_topics), range(docs_per_topic))
    return [
        (f"{topic}-{index}", None, generate_text(rng, topic, 90))
        for topic, index in doc_keys
    ]


def make_edge_case_corpus(rng: random.Random) -> list[tuple]:
    texts = [
        generate_text(rng, n % 5, rng.choice([50, 60, 60, 90, 400])) for n in range(30)
    ]
    texts += [
        mutate_text(rng, texts[n], rate)
        for n, rate in product(range(4), (0.03, 0.2, 0.45))
    ]
    texts += [texts[0]] * 14 + [
        texts[1].upper(),
        texts[2] + " " + texts[2],
        " ".join(texts[3].split()[::-1]),
    ]
    # A chain of overlapping texts, each similar only to its neighbors.
    texts += [
        " ".join(f"link{n}" for n in range(start, start + 60))
        for start in range(0, 120, 20)
    ]
    texts += [
        "lone " * 60,
        "lone " * 9 + generate_text(rng, 9),
        "the of " * 30,
        "the " * 50,
        "? " * 55,
        generate_text(rng, 1, 49),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "ÄÖ\u00a0жук\u2009𝑥𝑦\x1f漢字 e\u0301a it's 3.25 X-rays snake_case ² " * 6,
    ]
    ids = [
        "007",
        "1e3",
        'quote"d',
        "com,ma",
        " padded ",
        "line\r\nbreak",
        "",
        "back\\slash",
        "\uffee",
        "𝑥",
        "NULL",
    ]
    ids += [f"d{n}" for n in rng.sample(range(100, 999), len(texts) - len(ids))]
    time_offsets = [
        None,
        *map(timedelta, (0, 1, 30)),
        timedelta(30, microseconds=1),
        timedelta(31),
        timedelta(75),
    ]
    return [
        (
            doc_id,
            rng.choice([None, None, "", "The Axes of w7"]),
            text,
            rng.choice([None, "", "journal", "journal", "Journal", "a/b=c"]),
            (
                None
                if (offset := rng.choice(time_offsets)) is None
                else BASE_TIMESTAMP + offset
            ),
        )
        for doc_id, text in zip(ids, texts, strict=True)
    ]


def _make_edge_case_lines(rng: random.Random, corpus: list[tuple]) -> list[tuple]:
    lines = [
        (
            rng.choice(["alpha", "../be ta"]),
            json.dumps({"text": text, "_id": doc_id, "title": title, "metadata": {}}),
        )
        for doc_id, title, text, *_ in rng.choices(corpus, k=70)
    ]
    lines += [
        ("alpha", line)
        for line in (
            '{"_id": 17, "text": "old"}',
            '{"_id": "17", "text": null, "title": [1]}',
        )
    ]
    lines += [
        ("broken", line)
        for line in (
            "",
            " \t",
            '{"_id": "cut',
            "{'_id': 'a'}",
            "[]",
            "7",
            '{"_id": ""}',
            "{}",
        )
    ]
    lines += [("short", '{"_id": "s", "text": "too short"}')] * 2
    return rng.sample(
        [(3 * index, *line) for index, line in enumerate(lines)], len(lines)
    )


def _make_edge_case_updates(rng: random.Random, corpus: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, *_ in corpus[:12]] + [f"new{n}" for n in range(12)]
    texts = [text for _, _, text, *_ in corpus[:6]] * 2 + [
        None,
        "short",
        "the " * 50,
        generate_text(rng, "new"),
        "novel " * 50,
    ]
    updates = [
        (
            update_id,
            rng.choice(ids),
            BASE_TIMESTAMP + timedelta(rng.randrange(3)),
            rng.random() < 0.2,
            None,
            rng.choice(texts),
        )
        for update_id in rng.sample(range(100), 45)
    ]
    updates.append((100, corpus[0][0], BASE_TIMESTAMP, False, *corpus[0][1:4]))
    return updates + rng.choices(updates, k=10)


def _make_edge_case_runs(
    rng: random.Random, splits: list[tuple], n_times: int
) -> list[tuple]:
    grid = product(
        (1, 2, 3), ("longest_docs", "", "a/b"), (False, True), (0.3, 0.9), splits
    )
    configs = [
        config
        for config in grid
        if config[0] == 1 or not (config[2] and (config[0] == 3 or config[3] == 0.9))
    ]
    configs = rng.choices(configs, k=len(configs))
    runs = [
        (
            *(
                run_id,
                experiment,
                sample,
                500 * experiment,
                heuristic,
                threshold,
                *split,
            ),
            rng.choice([None, 0, 8, 8, 8, 8]),
            *[
                rng.choice([None, 0.0, 2.0, 2.0, rng.uniform(1, 9), rng.uniform(1, 9)])
                for _ in range(n_times)
            ],
            BASE_TIMESTAMP + timedelta(hours=rng.randrange(72)),
        )
        for run_id, (experiment, sample, heuristic, threshold, split) in enumerate(
            configs
        )
    ]
    return runs + rng.choices(runs, k=8)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    corpus = make_edge_case_corpus(rng)
    queries = [generate_text(rng, n, 8) for n in range(4)] + [
        None,
        "",
        "unheard",
        "link3 link4",
        "link4 LINK3",
        "w0",
    ]
    doc_ids = [*(row[0] for row in corpus), None, "?"]
    qrel_keys = product(
        ["test", "test", "train", "dev"], [*map(str, range(11)), None], doc_ids
    )
    qrels = [
        (*key, rng.choice([None, -1, 0, 0, 1, 2]))
        for key in rng.sample(list(qrel_keys), 700)
    ]
    return {
        "corpus": corpus,
        "corpus_lines": _make_edge_case_lines(rng, corpus),
        "corpus_updates": _make_edge_case_updates(rng, corpus),
        "documents": [(index * 7, row[2]) for index, row in enumerate(corpus)],
        "search_queries": [(str(index), text) for index, text in enumerate(queries)],
        "qrels": [(line_id, *row) for line_id, row in enumerate(qrels)],
        "exact_runs": _make_edge_case_runs(rng, [()], n_times=4),
        "parallel_runs": _make_edge_case_runs(
            rng, [(0, 4), (4, 4), (4, 7), (9, 4), (9, 7)], n_times=3
        ),
    }
