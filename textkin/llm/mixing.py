"""Sample a corpus to target mixture weights by iterative proportional fitting (raking).

Token counts are aggregated per cell, a combination of source, language and topic. Each cell's sampling probability is
then raked, one dimension at a time, until the expected sample meets the targets of all dimensions simultaneously.
Finally, each document is sampled with the probability of its cell.

The number of cells is unbounded. They are raked on the driver if they are small enough to broadcast; otherwise the same
algorithm runs on a distributed DataFrame.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.functions.scores import total
from textkin.llm import arrays
from textkin.llm.frames import keyed, row_key, store, text_metrics_column
from textkin.operators.joins import fits_broadcast, lookup
from textkin.sources.files import TemporaryFolder
from textkin.sources.scratch import (
    IterationCheckpointer,
    create_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

N_TOPICS = 8

_KEYWORD_CHARS = 6
_TOLERANCE = 1e-8
# Without a cap, conflicting targets would make some rates grow without bound.
_MAX_RATE = 1e6
_SWEEPS_PER_CHECK = 50
_MAX_CHECKS = 10_000


@dataclass(frozen=True)
class TemperedTarget:
    """Weights every value, including null, in proportion to its token count raised to ``exponent``.

    If ``n_named`` is set, values outside the ``n_named`` largest are pooled with null and share its target.
    """

    exponent: float = 0.5
    n_named: int | None = None


# Explicit weights by column value. The None key covers null and all unlisted values; without it they get zero weight.
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixConfig:
    """The targets for each column, and the fraction of all tokens to sample."""

    targets: Mapping[str, Weights | TemperedTarget] = field(
        default_factory=lambda: dict.fromkeys(
            ["source", "lang", "topic"], TemperedTarget()
        )
    )
    token_share: float = 0.5
    seed: int = 0

    def __post_init__(self):
        explicit_targets = [
            target
            for target in self.targets.values()
            if not isinstance(target, TemperedTarget)
        ]
        if not self.targets or not 0 < self.token_share <= 1:
            raise ValueError(
                "a mix needs a target, and a token share above 0 and at most 1"
            )
        if not all(
            0 <= weight < math.inf
            for target in explicit_targets
            for weight in target.values()
        ):
            raise ValueError("weights must be finite and not negative")


def draw_sample(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``strata``, ``n_tokens``, ``probability``, the ``kept`` flag and ``row_key`` for each row.

    Tokens are split on ASCII whitespace. If there is no ``topic`` column, each text is hashed to one of ``N_TOPICS``
    buckets by its most frequent long word. Sampling is without replacement, so a stratum with too few tokens is taken
    in full and the shortfall is redistributed to the others by weight. If the dimensions' targets conflict, the
    nearest mix that raking converges to is used and a warning is logged.

    The random draw depends only on the seed, id and text, so it is deterministic, null ids are sampled like any other,
    and duplicate rows are kept or dropped together. A null text has no tokens, and nothing is sampled from a cell with
    no tokens. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    profiles = store(
        docs.select("doc_id", row_key(), *_build_profile_columns(docs, mix))
    )
    folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        probabilities = _SamplingProbabilities(profiles, mix, folder)
    return probabilities.draw(profiles).select(
        "doc_id", "strata", "n_tokens", "probability", "kept", "row_key"
    )


def sample_documents(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows that ``draw_sample`` keeps, with all their columns.

    Rows are sampled map-side, with no shuffle, unless the cell table is too large to broadcast.
    """
    n_tokens, strata = _build_profile_columns(docs, mix)
    folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        probabilities = _SamplingProbabilities(
            store(docs.select(n_tokens, strata)), mix, folder
        )
    return probabilities.draw(keyed(docs, strata)).filter("kept").select("document.*")


class _SamplingProbabilities:
    """Per-cell probabilities, calibrated on the ``strata`` and ``n_tokens`` of all rows and stored in ``folder``."""

    def __init__(self, profiles: DataFrame, mix: MixConfig, folder: TemporaryFolder):
        keys = {name: f"stratum_{i}" for i, name in enumerate(mix.targets)}
        targets = {
            key: _resolve_target(profiles, name, mix.targets[name])
            for name, key in keys.items()
        }
        strata = [
            _assign_stratum(F.col("strata")[name], targets[key]).alias(key)
            for name, key in keys.items()
        ]
        self._cell = F.struct(*strata)
        self._seed = mix.seed

        cells = store(profiles.groupBy(*strata).agg(F.sum("n_tokens").alias("tokens")))
        calibrate, join_hint = (
            (_calibrate_arrays, "broadcast")
            if fits_broadcast(cells)
            else (_calibrate_table, "merge")
        )
        calibrated = store(calibrate(cells, targets, mix), folder)
        self._table = calibrated.select(
            F.struct(*targets).alias("cell"), "probability"
        ).hint(join_hint)

    def draw(self, df: DataFrame) -> DataFrame:
        """Join each row's ``probability`` by its ``strata``, and add a ``kept`` flag by hashing its ``row_key``."""
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), "row_key"), 11
        ) / float(1 << 53)
        df = df.withColumn("cell", self._cell).join(self._table, "cell")
        return df.withColumn("kept", uniform < F.col("probability"))


def _calibrate_arrays(
    cells: DataFrame, targets: Mapping[str, Weights | TemperedTarget], mix: MixConfig
) -> DataFrame:
    """Return each cell's strata and sampling ``probability``, computed in memory on the driver."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in targets])
    tokens = table["tokens"].to_numpy()
    strata = ()
    weights = []
    for key, target in targets.items():
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        strata += (encoded.indices.to_numpy().astype(np.intp),)
        if isinstance(target, TemperedTarget):
            weights.append(
                np.maximum(np.bincount(strata[-1], tokens), 1.0) ** target.exponent
            )
        else:
            weights.append(
                np.array(
                    [target.get(value, 0) for value in encoded.dictionary.to_pylist()],
                    float,
                )
            )
    probabilities = pa.array(
        rake(tokens, strata, _compute_token_targets(tokens, strata, weights, mix))
    )
    return cells.sparkSession.createDataFrame(
        table.select(list(targets)).append_column("probability", probabilities)
    )


def _compute_token_targets(
    tokens: np.ndarray,
    strata: tuple[np.ndarray, ...],
    weights: list[np.ndarray],
    mix: MixConfig,
) -> list[np.ndarray]:
    """Return each dimension's token targets by stratum. Cells with zero weight in any dimension are excluded."""
    eligible_tokens = tokens * np.all(
        [w[codes] > 0 for codes, w in zip(strata, weights, strict=True)], axis=0
    )
    budget = mix.token_share * tokens.sum()
    return [
        allocate_budget(w, np.bincount(codes, eligible_tokens, len(w)), budget)
        for codes, w in zip(strata, weights)
    ]


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a token budget in proportion to ``weights``, capping each stratum at its ``available`` tokens."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        remaining = budget - available[is_capped].sum()
        allocation = np.where(
            is_capped, available, remaining * weights / (weights[~is_capped].sum() or 1)
        )
        if not (allocation > available).any():
            return allocation
        is_capped |= allocation > available


def rake(
    tokens: np.ndarray, strata: tuple[np.ndarray, ...], targets: list[np.ndarray]
) -> np.ndarray:
    """Fit per-cell probabilities so that each stratum's expected token count meets its target in every dimension.

    A cell's rate is the product of one factor for each of its strata. Rates above 1 are capped at a probability of 1,
    and raking continues until the other cells cover the shortfall.

    The first sweeps are eager: a stratum below its target assigns the entire shortfall to its uncapped cells (rate
    below 1), so a small source that must be taken in full converges quickly. Later sweeps are not eager, because
    conflicting targets would oscillate.
    """
    rates = (tokens > 0).astype(float)

    def compute_expected_tokens(codes: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(rates, 1), len(target))

    for check in range(_MAX_CHECKS):
        prev_probs = np.minimum(rates, 1)
        for codes, target in (
            _SWEEPS_PER_CHECK * list(zip(strata, targets, strict=True))[::-1]
        ):
            expected = compute_expected_tokens(codes, target)
            factors = target / np.maximum(expected, _TOLERANCE)
            if check == 0:
                expected_uncapped = np.bincount(
                    codes, tokens * rates * (rates < 1), len(target)
                )
                has_shortfall = (expected < target) & (expected_uncapped > _TOLERANCE)
                factors[has_shortfall] = (
                    1
                    + (target - expected)[has_shortfall]
                    / expected_uncapped[has_shortfall]
                )
            rates = np.minimum(rates * factors[codes], _MAX_RATE)
        if (
            np.abs(np.minimum(rates, 1) - prev_probs) @ tokens
            <= _TOLERANCE * tokens.sum()
        ):
            gap = max(
                np.abs(compute_expected_tokens(codes, target) - target).sum()
                for codes, target in zip(strata, targets)
            )
            _warn_on_target_gap(gap, tokens.sum())
            return np.minimum(rates, 1)
    raise RuntimeError("raking did not settle")


def _warn_on_target_gap(gap: float, n_tokens: int) -> None:
    if gap > math.sqrt(_TOLERANCE) * n_tokens:
        log.warning(
            "the targets contradict each other; one dimension is off by %d tokens", gap
        )


def _calibrate_table(
    cells: DataFrame, targets: Mapping[str, Weights | TemperedTarget], mix: MixConfig
) -> DataFrame:
    """Distributed version of ``_calibrate_arrays`` for any number of cells. Only totals are collected to the driver."""
    (n_tokens,) = cells.agg(total("tokens")).first()
    weights = {key: _stratum_weight(key, target) for key, target in targets.items()}
    eligible_tokens = F.when(
        F.array_min(F.array(*weights.values())) > 0, F.col("tokens")
    )
    cell_rates = cells.withColumn("rate", (F.col("tokens") > 0).cast("double"))
    for key, weight in weights.items():
        strata = cells.groupBy(key).agg(
            F.sum("tokens").alias("tokens"), total(eligible_tokens).alias("available")
        )
        strata = store(strata.withColumn("weight", weight))
        allocation = _allocate_budget_column(strata, mix.token_share * n_tokens)
        cell_rates = lookup(
            cell_rates, strata.select(key, allocation.alias(f"{key}_target")), [key]
        )
    return _rake_table(store(cell_rates), list(targets), n_tokens)


def _stratum_weight(key: str, target: Weights | TemperedTarget) -> Column:
    """Build the weight expression for the stratum in column ``key``. Tempered targets use the ``tokens`` column."""
    if isinstance(target, TemperedTarget):
        return F.greatest("tokens", F.lit(1)) ** target.exponent
    explicit_weights = [
        F.when(F.col(key).eqNullSafe(value), float(weight))
        for value, weight in target.items()
    ]
    return F.coalesce(*explicit_weights, F.lit(0.0))


def _allocate_budget_column(strata: DataFrame, budget: float) -> Column:
    """Distributed version of ``allocate_budget`` for a DataFrame with ``weight`` and ``available`` columns."""
    weight = F.col("weight")
    available = F.col("available")
    scale = 0.0
    while True:
        is_capped = weight * scale > available
        capped_tokens, uncapped_weight = strata.agg(
            total(F.when(is_capped, available)), total(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - capped_tokens) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_scale <= scale:
            return F.least(weight * scale, available)
        scale = next_scale


def _rake_table(cells: DataFrame, keys: list[str], n_tokens: int) -> DataFrame:
    """Distributed ``rake`` over cells with ``tokens``, ``rate`` and stratum targets. Stops once the targets are met."""
    probability = F.least("rate", F.lit(1.0))
    cell_checkpointer = IterationCheckpointer()
    factor_checkpointer = IterationCheckpointer()

    def sum_gaps(factors: DataFrame) -> float:
        return factors.agg(total("gap")).first()[0]

    for check in range(_MAX_CHECKS):
        cells = cells.withColumn("before", probability)
        for _ in range(_SWEEPS_PER_CHECK):
            targets_met = True
            for key in reversed(keys):
                factors = factor_checkpointer.advance(
                    _compute_raking_factors(cells, key, eager=check == 0)
                )
                targets_met = targets_met and sum_gaps(factors) <= _TOLERANCE * n_tokens
                with_factors = lookup(cells, factors.drop("gap"), [key])
                rate = F.least(F.col("rate") * F.col("factor"), F.lit(_MAX_RATE))
                cells = cell_checkpointer.advance(
                    with_factors.withColumn("rate", rate).drop("factor")
                )
            if targets_met:
                break
        (token_delta,) = cells.agg(
            total(F.abs(probability - F.col("before")) * F.col("tokens"))
        ).first()
        if targets_met or token_delta <= _TOLERANCE * n_tokens:
            _warn_on_target_gap(
                max(sum_gaps(_compute_raking_factors(cells, key)) for key in keys),
                n_tokens,
            )
            return cells.select(*keys, probability.alias("probability"))
    raise RuntimeError("raking did not settle")


def _compute_raking_factors(
    cells: DataFrame, key: str, *, eager: bool = False
) -> DataFrame:
    """For each stratum of one dimension, return the ``gap`` to its target and the ``factor`` to scale its rates by."""
    tokens = F.col("tokens")
    rate = F.col("rate")
    target = F.max(f"{key}_target")
    expected = F.sum(tokens * F.least(rate, F.lit(1.0)))
    expected_uncapped = F.sum(F.when(rate < 1, tokens * rate))
    factor = target / F.greatest(expected, F.lit(_TOLERANCE))
    if eager:
        factor = F.when(
            (expected < target) & (expected_uncapped > _TOLERANCE),
            1 + (target - expected) / expected_uncapped,
        ).otherwise(factor)
    return cells.groupBy(key).agg(
        F.abs(target - expected).alias("gap"), factor.alias("factor")
    )


def _build_profile_columns(docs: DataFrame, mix: MixConfig) -> tuple[Column, Column]:
    """Build the ``n_tokens`` column and a ``strata`` struct of the target columns cast to strings."""
    metrics = text_metrics_column(_compute_text_metrics, "n_tokens long, topic string")
    derived = {} if "topic" in docs.columns else {"topic": metrics["topic"]}
    strata = [
        derived.get(name, F.col(name)).cast("string").alias(name)
        for name in mix.targets
    ]
    return metrics["n_tokens"].alias("n_tokens"), F.struct(*strata).alias("strata")


def _compute_text_metrics(texts: pa.Array) -> dict:
    words = arrays.TokenizedWords(pc.ascii_lower(texts))
    is_long = (pc.utf8_length(words.distinct).to_numpy() >= _KEYWORD_CHARS)[words.codes]
    hashes = (arrays.hash_strings(words.distinct) >> 32).astype(np.int64)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)[is_long]
    doc_word_keys, counts = np.unique(
        doc_indices << 32 | hashes[words.codes[is_long]], return_counts=True
    )
    keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(
        keywords, doc_word_keys >> 32, counts << 32 | doc_word_keys & 0xFFFFFFFF
    )
    return {
        "n_tokens": words.counts,
        "topic": pa.array(keywords % N_TOPICS, mask=keywords == 0).cast(pa.string()),
    }


def _resolve_target(
    profiles: DataFrame, name: str, target: Weights | TemperedTarget
) -> Weights | TemperedTarget:
    """Cast the keys of explicit weights to strings, or convert a target with ``n_named`` set to explicit weights."""
    if not isinstance(target, TemperedTarget):
        (values,) = (
            profiles.sparkSession.range(1)
            .select(F.array(*map(F.lit, target)).cast("array<string>"))
            .first()
        )
        return dict(zip(values, target.values(), strict=True))
    if target.n_named is None:
        return target
    totals = profiles.groupBy(F.col("strata")[name].alias("value")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    top_totals = dict(
        totals.dropna().orderBy(F.desc("tokens"), "value").take(target.n_named)
    )
    other_tokens = (profiles.agg(F.sum("n_tokens")).first()[0] or 0) - sum(
        top_totals.values()
    )
    return {
        value: tokens**target.exponent
        for value, tokens in {None: other_tokens, **top_totals}.items()
    }


def _assign_stratum(value: Column, target: Weights | TemperedTarget) -> Column:
    """Return the value, or null if the target has explicit weights that do not list it."""
    if isinstance(target, TemperedTarget):
        return value
    return F.when(value.isin([key for key in target if key is not None]), value)
