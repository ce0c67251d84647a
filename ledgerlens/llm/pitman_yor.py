"""Document scoring with a hierarchical Pitman-Yor bigram model of the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words
that follow it. Each of its tables is a customer in a parent restaurant shared by all contexts,
which backs off to a uniform distribution over the vocabulary plus one unknown word. See Teh, "A
hierarchical Bayesian language model based on Pitman-Yor processes" (ACL 2006).

A Gibbs sweep has two phases. Bigram blocks resample their table counts and report them per word.
Word shards then resample the parent and return updated weights. No n-gram is pruned, and the model
stays distributed across the blocks and shards: only three totals are collected per sweep.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import union_all
from ledgerlens.llm.arrays import sizes_to_offsets, row_sums
from ledgerlens.llm.bigrams import Grid, count_bigrams, encode_bigram_keys
from ledgerlens.llm.parcels import (
    Inbox,
    Message,
    run_superstep,
    concat_message_arrays,
    filter_by_kind,
    deserialize_messages,
    iter_address_slices,
    sum_totals,
)
from ledgerlens.llm.seating import Restaurants
from ledgerlens.llm.tables import store, stores_result
from ledgerlens.llm.workers import prepare_workers, sanitized_text

_DOCUMENT_SUMS_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double,"
    " score double"
)


@dataclass(frozen=True)
class PitmanYorSettings:
    """Priors for both levels of the model, and the numbers of burn-in and averaged sweeps."""

    contexts: Restaurants = Restaurants(discount=0.85, strength=5.0)
    parent: Restaurants = Restaurants(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    bytes_per_block: int = 12 * 1024**2


@stores_result
def score_documents(
    docs: DataFrame, held_out: Column, settings: PitmanYorSettings = PitmanYorSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    A text is tokenized into its words, with A-Z lowercased, plus an end token. A null or empty
    text has only the end token. Words are identified by 64-bit hashes. Rows are not deduplicated
    or filtered by id for training or scoring. Each input row produces:

    - ``doc_id``, ``held_out`` (false if the condition is null), ``n_tokens`` and ``n_known``;
    - ``train_tokens``, and ``base_score``: the log10 probability under an add-one unigram model;
    - ``score``, the sum of log10 predictive probabilities averaged over the samples, and the
      corresponding ``perplexity``.

    Other columns are ignored. Without training rows every token is unknown, and scores are zero.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text(), ~held_out.eqNullSafe(True)
    )
    rows = rows.toDF("doc_id", "text", "trains")
    grid = Grid.for_corpus(rows, settings.bytes_per_block)
    corpus = grid.spread(rows)
    train_tokens, vocab_size = map(int, sum_totals(corpus, 2))
    predictions = _Sampler(settings, grid, vocab_size).predict(
        filter_by_kind(corpus, "bigrams")
    )

    grouped_messages = (
        filter_by_kind(corpus, "documents").unionByName(predictions).groupBy("address")
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(train_tokens + vocab_size + 1)
    )
    return grouped_messages.applyInArrow(
        _sum_by_document, _DOCUMENT_SUMS_SCHEMA
    ).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _ParentTotals(NamedTuple):
    customers: float = 0
    tables: float = 0
    weight: float = 0


@dataclass(frozen=True)
class _Sampler:
    settings: PitmanYorSettings
    grid: Grid
    words: int

    @stores_result
    def predict(self, bigrams: DataFrame) -> DataFrame:
        """Reply to each bigram message with the log10 probabilities of its bigrams."""
        parent_totals: list[_ParentTotals] = []
        samples = self._sample(bigrams, parent_totals)
        return run_superstep(
            partial(self._predict_block, parent_totals), bigrams, samples
        )

    @stores_result
    def _sample(
        self, bigrams: DataFrame, parent_totals: list[_ParentTotals]
    ) -> DataFrame:
        """Run the Gibbs sampler, starting from one table per distinct bigram.

        Returns the post-burn-in samples and appends each sweep's totals to ``parent_totals``.
        """
        count_messages = store(run_superstep(self._count_dishes, bigrams))
        bigram_counts = filter_by_kind(count_messages, "dishes")
        weights = []
        samples = [
            run_superstep(
                _count_context_customers, filter_by_kind(count_messages, "visits")
            )
        ]
        for sweep in range(self._kept_sweeps.stop):
            prev_totals = (
                parent_totals[-1] if parent_totals else _ParentTotals(tables=self.words)
            )
            context_state = run_superstep(
                partial(self._seat_contexts, sweep, prev_totals),
                bigram_counts,
                *weights,
            )
            state = store(
                run_superstep(
                    partial(self._seat_parent, sweep, prev_totals), context_state
                )
            )
            parent_totals.append(_ParentTotals(*sum_totals(state, 3)))
            weights = [state.where(F.col("kind").isin("openness", "popularity"))]
            if sweep in self._kept_sweeps:
                samples.append(state.where(F.col("kind").endswith(f" {sweep}")))
        return union_all(samples)

    @property
    def _kept_sweeps(self) -> range:
        return range(
            self.settings.burn_in, self.settings.burn_in + self.settings.samples
        )

    def _random(self, *stream_key: int) -> np.random.Generator:
        """Create a separately seeded RNG per sweep and address, so task retries are deterministic."""
        return np.random.default_rng([self.settings.seed, *stream_key])

    def _count_dishes(self, block: int, inbox: Inbox) -> Iterator[Message]:
        keys, counts = count_bigrams(inbox["bigrams"])
        (context_ids, context_indices), (word_ids, word_indices) = self._words_of(
            block, keys
        )
        context_deltas = np.diff(context_indices, prepend=0) % len(context_ids)
        yield Message(
            "dishes",
            block,
            block,
            [context_ids, word_ids, context_deltas, word_indices, counts],
        )
        yield from self._to_shards(
            "visits", block, context_ids, np.bincount(context_indices, counts)
        )

    def _to_shards(
        self, kind: str, block: int, word_ids: np.ndarray, counts: np.ndarray
    ) -> Iterator[Message]:
        for shard, shard_slice in iter_address_slices(word_ids % self.grid.size):
            deltas = np.diff(word_ids[shard_slice] // self.grid.size, prepend=0)
            yield Message(
                kind, shard, block, [deltas, counts[shard_slice].astype(np.int64)]
            )

    def _words_of(
        self, block: int, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Dictionary-encode the first, then the second words of a block's bigrams.

        Yields the distinct word ids, ordered by shard, and each bigram's index into them.
        """
        for local_ids, grid_coord in zip(
            (keys >> 32, keys & 0xFFFFFFFF), divmod(block, self.grid.side)
        ):
            distinct_ids = np.flatnonzero(np.bincount(local_ids))
            distinct_ids = distinct_ids[
                np.argsort(distinct_ids % self.grid.side, kind="stable")
            ]
            id_to_index = np.empty(distinct_ids.max() + 1, np.int64)
            id_to_index[distinct_ids] = np.arange(len(distinct_ids))
            yield distinct_ids * self.grid.side + grid_coord, id_to_index[local_ids]

    def _seat_contexts(
        self, sweep: int, prev_totals: _ParentTotals, block: int, inbox: Inbox
    ) -> Iterator[Message]:
        context_ids, word_ids, context_deltas, word_indices, customers = inbox[
            "dishes"
        ][0].arrays
        context_indices = np.cumsum(context_deltas) % len(context_ids)
        tables = np.minimum(customers, 1)
        if prev_totals.customers:
            (context_weights,), (word_weights,) = concat_message_arrays(
                inbox["openness"]
            ), concat_message_arrays(inbox["popularity"])
            new_table_weights = (
                context_weights[context_indices]
                * (word_weights / prev_totals.weight)[word_indices]
            )
            rng = self._random(sweep, 1, block)
            tables = self.settings.contexts.draw_tables(
                customers, new_table_weights, rng
            )
        yield Message(f"tables {sweep}", block, block, [tables[customers > 1]])
        yield from self._to_shards(
            "served", block, context_ids, np.bincount(context_indices, tables)
        )
        yield from self._to_shards(
            "ordered", block, word_ids, np.bincount(word_indices, tables)
        )

    def _seat_parent(
        self, sweep: int, prev_totals: _ParentTotals, shard: int, inbox: Inbox
    ) -> Iterator[Message]:
        # Forward the table counts of the block with this shard's id, to be stored with the sweep.
        yield from inbox[f"tables {sweep}"]
        parent = self.settings.parent
        rng = self._random(sweep, 2, shard)

        context_tables = _sum_by_word(inbox["served"])
        context_weights = self.settings.contexts.draw_openness(
            context_tables, rng
        ).astype(np.float32)
        for message in inbox["served"]:
            requested_ids = np.cumsum(message.arrays[0])
            yield Message(
                "openness", message.sender, shard, [context_weights[requested_ids]]
            )
            yield Message(
                f"served {sweep}",
                message.sender,
                shard,
                [context_tables[requested_ids]],
            )

        customers = _sum_by_word(inbox["ordered"])
        new_table_weight = parent.draw_openness(
            prev_totals.tables, self._random(sweep, 3)
        ) / (self.words + 1)
        tables = parent.draw_tables(
            customers, np.full(len(customers), new_table_weight), rng
        )
        # Once normalized, this is a Dirichlet draw around the parent's predictive distribution.
        word_weights = rng.gamma(
            customers - parent.discount * tables + new_table_weight
        ) * (customers > 0)
        for message in inbox["ordered"]:
            requested_ids = np.cumsum(message.arrays[0])
            yield Message(
                "popularity",
                message.sender,
                shard,
                [word_weights[requested_ids].astype(np.float32)],
            )
            yield Message(
                f"parent {sweep}",
                message.sender,
                shard,
                [customers[requested_ids], tables[requested_ids]],
            )
        yield Message(
            "totals",
            0,
            shard,
            totals=[customers.sum(), tables.sum(), word_weights.sum()],
        )

    def _predict_block(
        self, parent_totals: Sequence[_ParentTotals], block: int, inbox: Inbox
    ) -> Iterator[Message]:
        keys, customers = count_bigrams(inbox["bigrams"])
        (_, context_indices), (_, word_indices) = self._words_of(block, keys)
        context_customers = concat_message_arrays(inbox["visitors"])[0][context_indices]
        prob_sums = np.zeros(len(keys))
        for sweep in self._kept_sweeps:
            tables = np.minimum(customers, 1)
            (tables[customers > 1],) = inbox[f"tables {sweep}"][0].arrays
            (context_tables,) = concat_message_arrays(inbox[f"served {sweep}"])
            parent_probs = self.settings.parent.predict(
                *concat_message_arrays(inbox[f"parent {sweep}"]),
                *parent_totals[sweep][:2],
                1 / (self.words + 1),
            )
            prob_sums += self.settings.contexts.predict(
                customers,
                tables,
                context_customers,
                context_tables[context_indices],
                parent_probs[word_indices],
            )
        log_probs = np.log10(prob_sums / self.settings.samples).astype(np.float32)
        for message in inbox["bigrams"]:
            requested_log_probs = log_probs[
                keys.searchsorted(encode_bigram_keys(message))
            ]
            yield Message("predictions", message.sender, block, [requested_log_probs])


def _count_context_customers(shard: int, inbox: Inbox) -> Iterator[Message]:
    """Send each block the customer counts of its contexts, summed across all blocks."""
    context_customers = _sum_by_word(inbox["visits"])
    for message in inbox["visits"]:
        yield Message(
            "visitors",
            message.sender,
            shard,
            [context_customers[np.cumsum(message.arrays[0])]],
        )


def _sum_by_word(messages: Sequence[Message]) -> np.ndarray:
    if not messages:
        return np.zeros(0, np.int64)
    local_ids = np.concatenate([np.cumsum(message.arrays[0]) for message in messages])
    return np.bincount(local_ids, concat_message_arrays(messages)[1]).astype(np.int64)


def _sum_by_document(rows: pa.Table) -> pa.Table:
    inbox = deserialize_messages(rows)
    doc_ids, is_null_id, is_train, n_tokens, n_known, log_counts, prediction_indices = (
        inbox["documents"][0].arrays
    )
    scores = row_sums(
        concat_message_arrays(inbox["predictions"])[0][prediction_indices],
        sizes_to_offsets(n_tokens),
    )
    columns = [
        pa.array(doc_ids, mask=is_null_id),
        ~is_train,
        n_tokens,
        n_known,
        log_counts,
        scores,
    ]
    return pa.table(
        columns, names=[field.split()[0] for field in _DOCUMENT_SUMS_SCHEMA.split(",")]
    )
