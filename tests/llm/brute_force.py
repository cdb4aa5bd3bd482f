"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text, ...)`` tuples."""

import base64
import hashlib
import math
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, chain, combinations, groupby

import xxhash
from tokenizers import Tokenizer

from textkin.llm.sentence_dedup import SpanRule, split_sentences

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_LOWER))


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text, name="word_bpe_49k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def near_duplicates(docs, width=3, threshold="0.85"):
    """Return each document's ``doc_id``, distinct shingle count and the smallest id in its connected component."""
    shingle_sets = []
    for _, text, *_ in docs:
        words = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    min_jaccard = Fraction(threshold)
    components = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and min_size * min_jaccard.denominator >= max_size * min_jaccard.numerator
            and components[a] is not components[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if overlap >= min_jaccard * (min_size + max_size - overlap):
                components[a] |= components[b]
                for row in components[b]:
                    components[row] = components[a]
    min_ids = [
        min((docs[row][0] for row in component), key=id_order)
        for component in components
    ]
    return [
        (doc[0], len(shingles), min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def bpe_round_trip(docs):
    rows = []
    for doc_id, text, *_ in docs:
        ids = token_ids(text)
        decoded = tokenizer().decode(ids, skip_special_tokens=False)
        rows.append((doc_id, len(ids), sha256(packed(ids)), sha256(decoded.encode())))
    return rows


def compute_base_scores(docs):
    """Return ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens`` and the unigram ``base_score``."""
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, *_ in docs
    ]
    doc_tokens = [[*split_lowercase_words(text), None] for _, text, *_ in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (
            *(
                doc[0],
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc, tokens, is_held_out in zip(docs, doc_tokens, held_out)
    ]


def repeated_strings(docs, length=400):
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the digest of the remaining bytes."""
    texts = [(text or "").encode() for _, text, *_ in docs]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, *_), text in zip(docs, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removed_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                sum(is_removed for is_removed, _ in groupby(removed_mask)),
                sha256(remaining),
            )
        )
    return rows


def token_files(docs):
    """Return ``doc_id``, ``start``, ``n_tokens`` and the checksum. Assumes ids determine the document order."""
    rows, start = [], 0
    for doc_id, text, *_ in sorted(docs, key=lambda doc: id_order(doc[0])):
        ids = [*token_ids(text), 2]
        rows.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    return rows


def sentence_spans(sentences, rule, max_run_sentences=40):
    """Yield ``(key, word_range)`` for each sufficiently long sentence run and each fragment selected by winnowing."""
    sentence_words = [tuple(sentence.split()) for sentence in sentences]
    words = list(chain(*sentence_words))
    offsets = list(accumulate(map(len, sentence_words), initial=0))
    uncovered_starts = set(range(len(words) - rule.passage_words + 1))
    for first in range(len(sentence_words)):
        run_hash = 0
        for stop in range(
            first + 1, min(first + max_run_sentences, len(sentence_words)) + 1
        ):
            n_words = offsets[stop] - offsets[first]
            run_hash = hash((run_hash, sentence_words[stop - 1]))
            if (
                n_words >= rule.ample_words
                or n_words >= rule.min_words
                and stop - first >= rule.n_sentences
            ):
                uncovered_starts.difference_update(
                    range(offsets[stop] - rule.passage_words + 1, offsets[first])
                )
                yield run_hash, range(offsets[first], offsets[stop])
    word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) >> 32 for word in words]
    windows = (
        range(start, start + rule.passage_words - rule.ample_words + 1)
        for start in uncovered_starts
    )
    for first in sorted(
        {min(window, key=word_hashes.__getitem__) for window in windows}
    ):
        yield tuple(words[first : first + rule.ample_words]), range(
            first, first + rule.ample_words
        )


def repeated_sentences(docs, rule=SpanRule()):
    """Return ``doc_id``, the remaining text, ``n_sentences`` and ``n_removed``. Assumes ids determine the order."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: id_order(doc[0])
    ):
        sentences, removed = split_sentences(text or ""), set()
        for key, span in sentence_spans(sentences, rule):
            removed.update(span if key in seen else ())
            seen.add(key)
        words = [
            (index, word)
            for index, sentence in enumerate(sentences)
            for word in re.findall(r"\s*\S+\s*", sentence)
        ]
        remaining = (
            "".join(word for i, (_, word) in enumerate(words) if i not in removed)
            if removed
            else text or ""
        )
        results[doc_id, text] = (
            doc_id,
            remaining,
            len(sentences),
            len({words[i][0] for i in removed}),
        )
    return [results[doc[:2]] for doc in docs]


def compute_text_metrics(text):
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeats = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def line_quality(docs, max_doc_fraction=0.005, min_limit=10, max_limit=10_000):
    """Return ``doc_id``, the text metrics, ``kept``, ``depleted``, ``removed_lines`` and ``n_removed_words``."""
    normalized_docs = [
        [
            tuple(split_words(re.sub("[0-9]+", "0", line.lower())))
            for line in (text or "").split("\n")
        ]
        for _, text, *_ in docs
    ]
    texts_by_host = defaultdict(set)
    for doc, lines in zip(docs, normalized_docs):
        texts_by_host[doc[3]].add(tuple(filter(None, lines)))
    counts = Counter(
        (host, line)
        for host, texts in texts_by_host.items()
        for lines in texts
        for line in set(lines)
    )
    rows = []
    for (doc_id, text, _, host, _), lines in zip(docs, normalized_docs):
        limit = min(
            max(max_doc_fraction * len(texts_by_host[host]), min_limit), max_limit
        )
        removed = [
            index for index, line in enumerate(lines) if counts[host, line] > limit
        ]
        n_words, *_, failed = metrics = compute_text_metrics(text)
        n_removed = sum(len(lines[index]) for index in removed)
        depleted = bool(removed) and n_words - n_removed < max(20, n_words / 2)
        rows.append(
            (
                doc_id,
                *metrics,
                not failed and not depleted,
                depleted,
                removed,
                n_removed,
            )
        )
    return rows


def exact_duplicates(docs):
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the digest of the text without whitespace."""
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups["".join(split_words(text))].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    return [
        (doc_id, min(group)[2], len(group), rank == 0, sha256(text.encode()))
        for text, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    ]


def web_archive(pages, min_revisit_bytes=0):
    """Map ``(page_id, url, html)`` to ``page_id``, payload length and digest, ``record_type`` and ``refers_to``."""
    originals, rows = {}, []
    for page_id, url, html in sorted(
        pages, key=lambda page: (id_order(page[0]), page[1] or "")
    ):
        payload = (html or "").encode()
        original = originals.setdefault(payload, (page_id, url))
        is_revisit = original != (page_id, url) and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", original[0]) if is_revisit else ("response", None)),
            )
        )
    return rows
