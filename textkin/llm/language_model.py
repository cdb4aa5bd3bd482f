"""Text scoring with a neural language model trained on the corpus.

Each frequent word has its own unit in the log-bilinear network. Any other word gets the probability of its class times
its smoothed relative frequency in that class; one extra count per class is reserved for out-of-vocabulary words. The
probabilities therefore sum to 1 over the full vocabulary, which remains a distributed table regardless of its size.

Each task trains a replica of the network on its partition, and the replicas' weights are averaged. Every training text
is used once per epoch, over three rounds of increasing size, so each round starts from a better shared model.
"""

import math
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.llm.arrays import (
    Batches,
    to_list_array,
    split_batches_by_size,
    sizes_to_offsets,
    segment_sums,
)
from textkin.llm.frames import (
    TRANSFER_BYTES,
    compact_write_conf,
    store,
    store_result,
    text_or_empty,
    schema_with_doc_id,
)
from textkin.llm.log_bilinear import (
    END_TOKEN,
    Network,
    SoftmaxScorer,
    ModelSettings,
    TokenBatch,
    NceTrainer,
)
from textkin.operators.joins import max_tasks

# Word counts are pre-aggregated, and vocabulary lookups deduplicated, within each block of texts.
BLOCK_BYTES = TRANSFER_BYTES

_TRAINING_BYTES = 4 << 20
# Texts are hashed into 16 buckets; each round trains on the buckets between two consecutive boundaries.
_ROUND_BOUNDARIES = (0, 1, 4, 16)
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class UnitVocabulary:
    """The ``frequent`` words, plus the training token count and distinct word count of each unit."""

    frequent: list[str]
    n_tokens: np.ndarray
    n_words: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return (self.n_tokens + 1) / (self.n_tokens + 1).sum()

    def of(self, tokens: TokenBatch) -> np.ndarray:
        return tokens.units(self.frequent, len(self.n_tokens) - len(self.frequent))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the network ``weights`` and a ``vocabulary`` with the ``count`` of every training ``word``."""

    vocabulary: DataFrame
    units: UnitVocabulary
    weights: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.units.n_tokens.sum())

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. ``score`` is the text's
        log10 probability, and ``base_score`` is its log10 probability under a unigram model with add-one smoothing.

        Rows are scored independently, so null ids, duplicate ids and duplicate rows are preserved. Null text yields
        only the end token. Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select("doc_id", text_or_empty())
        return store_result(docs.sparkSession, lambda: self._score(texts, block_bytes))

    def _score(self, texts: DataFrame, block_bytes: int) -> DataFrame:
        """Compute partial scores in one pass, then look up each block's rare words once and add their contribution."""
        units, weights = self.units, self.weights
        schema = schema_with_doc_id(
            texts,
            f"{_SCORES_SCHEMA}, block long, rare array<int>, first_new int, new_words array<string>",
        )
        partial_scores = store(
            texts.mapInArrow(
                lambda batches: _score_units(batches, units, weights, block_bytes),
                schema,
            )
        )

        rare_words = partial_scores.select(
            "block", "first_new", F.posexplode("new_words").alias("place", "word")
        )
        counts = rare_words.selectExpr(
            "block", "first_new + place AS code", "word"
        ).join(self.vocabulary, "word")
        cogroup_inputs = partial_scores.drop("first_new", "new_words"), store(
            counts.select("block", "code", "count")
        )
        scores, counts = (
            df.repartition(max_tasks(texts.sparkSession), "block").groupBy("block")
            for df in cogroup_inputs
        )
        return scores.cogroup(counts).applyInArrow(
            _add_rare_word_scores,
            schema_with_doc_id(texts, _SCORES_SCHEMA).toNullable(),
        )


def train(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> LanguageModel:
    """Train a model on the ``text`` column. Null text is treated as empty; empty input makes all units equiprobable."""
    texts = docs.select(text_or_empty())
    vocabulary = store(_count_words(texts, settings.n_classes))
    units = _select_units(vocabulary, settings)
    weights = Network.untrained(units.shares, settings).weights
    for epoch, (low, high) in product(
        range(settings.epochs), pairwise(_ROUND_BOUNDARIES)
    ):
        in_round = F.pmod(
            F.xxhash64(F.lit(epoch), "text"), F.lit(_ROUND_BOUNDARIES[-1])
        ).between(low, high - 1)
        weights = _train_round(
            texts.filter(in_round),
            units,
            weights,
            settings,
            [settings.seed, epoch, low],
        )
    return LanguageModel(vocabulary, units, weights)


def _count_words(texts: DataFrame, n_classes: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for block in split_batches_by_size(batches, "text", BLOCK_BYTES):
            tokens = TokenBatch(block["text"])
            columns = {
                "word": tokens.distinct,
                "class": tokens.classes(n_classes),
                "count": np.bincount(tokens.codes),
            }
            yield pa.record_batch(columns)

    counts = texts.mapInArrow(count_partition, "word string, class int, count long")
    return counts.groupBy("word").agg(
        F.max("class").alias("class"), F.sum("count").alias("count")
    )


def _select_units(vocabulary: DataFrame, settings: ModelSettings) -> UnitVocabulary:
    """Select the frequent words and compute per-class totals. Collects one row per unit to the driver."""
    top_words = vocabulary.orderBy(
        F.col("word") != END_TOKEN, F.desc("count"), "word"
    ).take(settings.n_frequent)
    class_totals = np.zeros((settings.n_classes, 2), np.int64)
    for class_id, *totals in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[class_id] = totals
    for _, class_id, count in top_words:
        class_totals[class_id] -= count, 1
    totals = np.concatenate(
        [[(count, 1) for _, _, count in top_words] or [(0, 0)], class_totals]
    )
    return UnitVocabulary([word for word, _, _ in top_words] or [END_TOKEN], *totals.T)


def _train_round(
    texts: DataFrame,
    units: UnitVocabulary,
    weights: np.ndarray,
    settings: ModelSettings,
    seed: list[int],
) -> np.ndarray:
    """Train one replica per partition and return the average of their weights, weighted by token count."""

    def train_partition(batches: Batches) -> Batches:
        trainer = NceTrainer(
            weights, units.shares, settings, [*seed, TaskContext.get().partitionId()]
        )
        n_tokens = 0
        for block in split_batches_by_size(batches, "text", _TRAINING_BYTES):
            tokens = TokenBatch(block["text"])
            trainer.learn(units.of(tokens)[tokens.codes])
            n_tokens += len(tokens.codes)
        if n_tokens:
            row_ids = np.arange(len(weights))
            trained_weights = to_list_array(
                np.arange(len(weights) + 1) * weights.shape[1],
                trainer.network.weights.ravel(),
            )
            yield pa.record_batch(
                {
                    "row": row_ids,
                    "weights": trained_weights,
                    "n_tokens": np.full(len(row_ids), float(n_tokens)),
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "row long, weights array<float>, n_tokens double"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("weights")), F.col("n_tokens"))
    )
    with compact_write_conf(texts.sparkSession):
        means = sorted(replicas.groupBy("row").agg(weighted_mean).collect())
    return np.array([values for _, values in means], np.float32) if means else weights


def _score_units(
    batches: Batches, units: UnitVocabulary, weights: np.ndarray, block_bytes: int
) -> Batches:
    """Score texts with all rare words treated as out-of-vocabulary, and emit each text's ``rare`` word codes.

    Rare words are dictionary-encoded per ``block`` in order of first occurrence. ``new_words`` lists the words that
    first occur in a given text; their codes start at ``first_new``.
    """
    scorer = SoftmaxScorer(weights)
    is_class = np.arange(len(units.n_tokens)) >= len(units.frequent)
    frequent_counts = np.where(is_class, 0, units.n_tokens)
    unigram_log_probs = np.log10(
        (frequent_counts + 1) / (units.n_tokens.sum() + units.n_words.sum() + 1)
    )
    in_class_log_probs = np.where(
        is_class, -np.log10(units.n_tokens + units.n_words + 1), 0
    )

    for block_index, block in enumerate(
        split_batches_by_size(batches, "text", block_bytes)
    ):
        tokens = TokenBatch(block["text"])
        distinct_units = units.of(tokens)
        unit_ids = distinct_units[tokens.codes]
        is_rare = is_class[distinct_units]
        rare_codes = (np.cumsum(is_rare, dtype=np.int32) - 1)[
            tokens.codes[is_class[unit_ids]]
        ]
        rare_offsets = sizes_to_offsets(
            segment_sums(is_class[unit_ids], tokens.offsets)
        )
        new_word_offsets = np.append(
            np.int32(0), np.maximum.accumulate(rare_codes) + 1
        )[rare_offsets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": segment_sums(
                    (frequent_counts > 0)[unit_ids], tokens.offsets
                ),
                "base_score": segment_sums(unigram_log_probs[unit_ids], tokens.offsets),
                "score": segment_sums(
                    scorer.log_probabilities(unit_ids) / math.log(10)
                    + in_class_log_probs[unit_ids],
                    tokens.offsets,
                ),
                "block": np.full(
                    len(block), TaskContext.get().partitionId() << 32 | block_index
                ),
                "rare": to_list_array(rare_offsets, rare_codes),
                "first_new": new_word_offsets[:-1],
                "new_words": to_list_array(
                    new_word_offsets, tokens.distinct.filter(is_rare)
                ),
            }
        )


def _add_rare_word_scores(rows: pa.Table, known: pa.Table) -> pa.Table:
    rare_codes = rows["rare"].combine_chunks()
    codes = rare_codes.flatten().to_numpy()
    offsets = sizes_to_offsets(rare_codes.value_lengths())
    counts = np.zeros(codes.max(initial=0) + 1)
    counts[known["code"].to_numpy()] = known["count"].to_numpy()
    score_delta = segment_sums(np.log10(counts + 1)[codes], offsets)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": rows["n_tokens"],
            "n_known": rows["n_known"].to_numpy()
            + segment_sums((counts > 0)[codes], offsets),
            "base_score": rows["base_score"].to_numpy() + score_delta,
            "score": rows["score"].to_numpy() + score_delta,
        }
    )
