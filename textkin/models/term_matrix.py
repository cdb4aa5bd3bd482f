"""Iterative multiplication of the document-term matrix by narrow dense matrices, with every operand distributed.

Documents are hash-partitioned into blocks, and terms into the same number of shards. In each pass, a block uses the
current values of its terms to compute new document values and partial sums for those terms. Each shard aggregates the
partial sums and stores each term's totals once. The next pass sends each block the totals of the terms it contains.
Only fixed-size summaries are collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from textkin.functions.dense import (
    VectorBlock,
    matrix_to_list_array,
    by_term,
    pack_array,
    build_term_index,
    unpack_arrays,
)
from textkin.functions.scores import total
from textkin.operators.joins import lookup
from textkin.operators.placement import choose_block_size
from textkin.operators.tfidf import postings
from textkin.sources.literals import create_literal_df
from textkin.sources.scratch import IterationCheckpointer, cached

# Maps (block, term totals, document values) to (new document values, per-term partial sums, statistics to sum over all
# blocks). Totals and values are None on the first pass. Totals have the same dtype as the partial sums.
StepFunction = Callable[
    [VectorBlock, np.ndarray | None, np.ndarray | None],
    tuple[np.ndarray, np.ndarray, np.ndarray],
]

# Messages exchanged between blocks and shards. A shard stores one message for all its subscribing blocks (``askers``),
# with the indices of each block's terms (``places``) and the Gram matrix of its totals. A block's document values and
# statistics (``figures``) bypass aggregation: they form a separate message with a shard id beyond the real shards.
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shard": pa.int32(),
        "terms": pa.binary(),
        "totals": pa.binary(),
        "documents": pa.binary(),
        "figures": pa.list_(pa.float64()),
        "gram": pa.list_(pa.float64()),
        "askers": pa.list_(pa.int32()),
        "places": pa.list_(pa.binary()),
    }
)
_VECTOR_VALUES_SCHEMA = "vector_key string, values array<double>"
_TERM_VALUES_SCHEMA = "term_id long, values array<double>"


@dataclass(frozen=True)
class PassResult:
    """A pass's checkpointed messages, its summed statistics (``figures``), and the Gram matrix of the term totals."""

    messages: DataFrame
    figures: np.ndarray
    gram: np.ndarray


@dataclass(frozen=True)
class Factors:
    """A fitted model: ``values`` for each ``vector_key`` and each ``term_id``, and the weight of each component."""

    by_vector: DataFrame
    by_term: DataFrame
    strengths: list[float]

    @classmethod
    def empty(cls, spark: SparkSession) -> "Factors":
        return cls(
            create_literal_df(spark, [], _VECTOR_VALUES_SCHEMA),
            create_literal_df(spark, [], _TERM_VALUES_SCHEMA),
            [],
        )


class TermMatrix:
    """The distinct vectors of a corpus, cached in blocks. Requires at least one vector."""

    def __init__(self, blocks: DataFrame, n_blocks: int):
        self._blocks = blocks.groupBy("block")
        self._n_blocks = n_blocks
        self._state = IterationCheckpointer(keep=2)

    @classmethod
    @contextmanager
    def of(cls, distinct_vectors: DataFrame) -> Iterator["TermMatrix"]:
        (n_postings,) = distinct_vectors.agg(total("n_terms")).first()
        n_blocks = ceil(
            n_postings
            / choose_block_size(
                n_postings,
                distinct_vectors.sparkSession.sparkContext.defaultParallelism,
            )
        )
        block = F.pmod(F.hash("doc_id"), F.lit(n_blocks)).alias("block")
        seed = F.xxhash64("doc_id").alias("seed")
        rows = distinct_vectors.select(
            block, seed, "vector_key", "copies", "terms", "weights"
        )
        with cached(
            rows.repartitionById(n_blocks, "block").sortWithinPartitions("block")
        ) as blocks:
            yield cls(blocks, n_blocks)

    def _grouped(self, messages: DataFrame, key: str) -> GroupedData:
        return messages.repartitionById(self._n_blocks, key).groupBy(key)

    def _answers(self, result: PassResult) -> GroupedData:
        """Return the document values and term totals of a pass, grouped by block."""

        def split_by_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                if message["documents"][0].is_valid:
                    yield message
                    continue
                (terms,), (totals,) = unpack_arrays(message["terms"]), unpack_arrays(
                    message["totals"]
                )
                for block, indices in zip(
                    message["askers"][0].as_py(),
                    unpack_arrays(message["places"][0].values),
                ):
                    reply = {
                        "block": block,
                        "terms": pack_array(terms[indices]),
                        "totals": pack_array(totals.take(indices, axis=1)),
                    }
                    yield pa.RecordBatch.from_pylist([reply], message.schema)

        return self._grouped(
            result.messages.mapInArrow(split_by_block, result.messages.schema), "block"
        )

    def run(self, step: StepFunction, previous: PassResult | None = None) -> PassResult:
        """Run one pass. Only the results of this pass and the previous one remain readable."""
        n_shards = self._n_blocks

        def messages_to_table(messages: Iterator[dict]) -> pa.Table:
            return pa.concat_tables(
                pa.Table.from_pylist([message], _MESSAGE_SCHEMA) for message in messages
            )

        def process_block(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            block = VectorBlock(rows)
            state = (
                (by_term(replies)[1], *unpack_arrays(replies["documents"]))
                if replies
                else (None, None)
            )
            doc_values, totals, stats = step(block, *state)
            del state
            shard_order = np.argsort(block.terms % n_shards, kind="stable")
            shards, starts = np.unique(
                block.terms[shard_order] % n_shards, return_index=True
            )
            shard_messages = (
                {
                    "shard": shard,
                    "terms": pack_array(block.terms[indices]),
                    "totals": pack_array(totals.take(indices, axis=1)),
                }
                for shard, indices in zip(shards, np.split(shard_order, starts[1:]))
            )
            block_id = rows["block"][0].as_py()
            state_message = {
                "shard": n_shards + block_id,
                "documents": pack_array(doc_values),
                "figures": stats.ravel().astype(float),
            }
            return messages_to_table(
                {"block": block_id, **message}
                for message in chain(shard_messages, [state_message])
            )

        def aggregate_shard(received: pa.Table) -> pa.Table:
            if received["shard"][0].as_py() >= n_shards:
                return received
            received = pa.concat_tables(
                received.slice(row, 1)
                for row in np.argsort(received["block"].to_numpy())
            )
            (terms, indices_by_block), first_partial = build_term_index(received), next(
                unpack_arrays(received["totals"])
            )
            totals = np.zeros((len(first_partial), len(terms)))
            for indices, partial in zip(
                indices_by_block, unpack_arrays(received["totals"])
            ):
                totals[:, indices] += partial
            aggregated = {
                "shard": received["shard"][0].as_py(),
                "terms": pack_array(terms),
                "totals": pack_array(totals.astype(first_partial.dtype, copy=False)),
                "gram": (totals @ totals.T).ravel(),
                "askers": received["block"].to_pylist(),
                "places": [
                    pack_array(indices.astype(np.min_scalar_type(len(terms))))
                    for indices in indices_by_block
                ],
            }
            return pa.Table.from_pylist([aggregated], _MESSAGE_SCHEMA)

        schema = from_arrow_schema(_MESSAGE_SCHEMA)
        if previous is None:
            block_outputs = self._blocks.applyInArrow(
                lambda rows: process_block(rows, None), schema
            )
        else:
            block_outputs = self._blocks.cogroup(self._answers(previous)).applyInArrow(
                process_block, schema
            )
        messages = self._state.advance(
            self._grouped(block_outputs, "shard").applyInArrow(aggregate_shard, schema)
        )

        summaries = messages.select(
            F.posexplode(F.array("figures", "gram")).alias("kind", "values")
        )
        sums = sorted(
            summaries.select("kind", F.posexplode("values"))
            .groupBy("kind", "pos")
            .sum("col")
            .collect()
        )
        stats, gram = (
            np.array([value for kind, _, value in sums if kind == target_kind])
            for target_kind in (0, 1)
        )
        return PassResult(messages, stats, gram.reshape(isqrt(len(gram)), -1))

    def document_values(
        self,
        result: PassResult,
        extract: Callable[[VectorBlock, np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return the ``values`` array for each ``vector_key``, computed by ``extract`` from the next step's inputs."""

        def build_rows(rows: pa.Table, replies: pa.Table) -> pa.Table:
            block = VectorBlock(rows)
            values = extract(
                block, by_term(replies)[1], *unpack_arrays(replies["documents"])
            )
            return pa.table(
                {"vector_key": block.keys, "values": matrix_to_list_array(values)}
            )

        return self._blocks.cogroup(self._answers(result)).applyInArrow(
            build_rows, _VECTOR_VALUES_SCHEMA
        )

    def term_values(self, result: PassResult, transform: np.ndarray) -> DataFrame:
        """Return the ``values`` array for each ``term_id``: ``transform`` multiplied by its totals after a pass."""

        def build_rows(shard_messages: pa.Table) -> pa.Table:
            terms, totals = by_term(shard_messages)
            return pa.table(
                {"term_id": terms, "values": matrix_to_list_array(transform @ totals)}
            )

        return self._grouped(
            result.messages.where("terms IS NOT NULL"), "shard"
        ).applyInArrow(build_rows, _TERM_VALUES_SCHEMA)


def project(vectors: DataFrame, term_values: DataFrame) -> DataFrame:
    """Compute ``values`` as the weighted sum of term values, for each ``doc_id`` with at least one known term."""
    (width,) = term_values.select(F.size("values")).first() or (0,)
    entries = lookup(
        postings(vectors, "doc_id"),
        term_values.select("term_id", "values"),
        ["term_id"],
    )
    sums = ", ".join(
        f"sum(weight * `values`[{component}])" for component in range(width)
    )
    return entries.groupBy("doc_id").agg(
        F.expr(f"array({sums})").cast("array<double>").alias("values")
    )
