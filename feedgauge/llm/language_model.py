"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process (CRP) representation, each context word has a restaurant whose
dishes are the target words that follow it. Each of its tables is a customer of a shared parent
restaurant, whose base distribution is uniform over the training vocabulary plus one unknown word.

Table counts are sampled with blocked Gibbs sweeps. Given a gamma-distributed auxiliary mass for
each context and each parent dish, the table counts of all bigrams are conditionally independent,
and vice versa. A sweep therefore takes two shuffles, and no restaurant has to fit in a single task.
The data is partitioned into three kinds of block:

- a *text block* holds a subset of the documents and emits their pre-aggregated bigram counts;
- a *pair block* holds all customer and table counts for a subset of the bigrams;
- a *word block* holds the context totals and parent table counts for a subset of the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import (
    factorize,
    find_sorted_matches,
    run_starts,
    mix64,
    sort_with_indices,
)
from feedgauge.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    BlockMessage,
    to_arrow_table,
    group_by_recipient,
    partition_by_recipient,
    argsort_by_recipient,
    run_superstep,
    filter_by_kind,
)
from feedgauge.llm.seating import sample_table_counts
from feedgauge.llm.steps import store, store_with_metrics
from feedgauge.llm.words import LOWERCASE_TRANSLATION, Words, slice_batches, split_words

BLOCK_TOKENS = 1_500_000
MAX_SHORT_CODES = 1 << 22
"""Maximum number of frequent words encoded by rank instead of fingerprint in shuffles."""

_END_TOKEN = 0
_MASS_UNITS, _SCORE_UNITS = 2**10, 2**20
_PAIR_BLOCKS_PER_WORD_BLOCK = 4
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions are averaged over `samples` sweeps after `burn_in`.

    If `discount` is None, each level uses its leave-one-out estimate (Ney et al., 1994).
    """

    burn_in: int = 3
    samples: int = 3
    concentration: float = 10.0
    discount: float | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if self.samples < 1 or self.concentration <= 0:
            raise ValueError("samples and concentration must be positive")
        if self.discount is not None and not 0 < self.discount < 1:
            raise ValueError("discount must lie between 0 and 1")

    def discount_for(self, n_singletons: int, n_doubletons: int) -> float:
        """Return the configured discount, or estimate it from the n-grams seen once and twice."""
        return self.discount or (n_singletons + 1) / (
            n_singletons + 2 * n_doubletons + 2
        )


class _ModelParams(NamedTuple):
    """Global model parameters shared by all blocks."""

    sampler: SamplerConfig
    word_blocks: int
    tokens: int
    vocabulary: int
    context_discount: float
    parent_discount: float

    def parent_reserve(self, parent_tables: int) -> float:
        """Return the per-word weight of opening a new table in the parent restaurant."""
        new_table_weight = (
            self.sampler.concentration + self.parent_discount * parent_tables
        )
        return new_table_weight / (self.vocabulary + 1)


class _SweepTotals(NamedTuple):
    """Customer and table totals of the parent restaurant after a sweep."""

    number: int
    customers: int
    tables: int


def score_texts(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    blank text has only the end token. Words are identified by 61-bit fingerprints. Output columns:

    - `doc_id`, `held_out`, `n_tokens`, and `n_known`, the number of in-vocabulary tokens;
    - `train_tokens`, the total number of training tokens;
    - `base_score`, the log10 probability under a unigram model with add-0.5 smoothing;
    - `score`, the log10 probability under the Pitman-Yor model, and its per-token `perplexity`.

    IDs are passed through and may be null or duplicated; each duplicate row counts in training.
    Other columns are ignored. Empty input returns no rows. Without training data, every token is
    unknown and scores 0. Scores are deterministic for the same files and seed. Each task holds
    about `block_tokens` tokens, or one longer text; increase it for larger corpora if memory allows.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        "text",
    )
    text_blocks_df, pair_blocks = _count_pairs(texts_df, block_tokens)
    word_blocks = math.ceil(pair_blocks / _PAIR_BLOCKS_PER_WORD_BLOCK)
    pairs_df = filter_by_kind(text_blocks_df, "pairs")

    initial_df, pair_totals = run_superstep(
        partial(_init_restaurants, word_blocks), pairs_df
    )
    key_counts_df = filter_by_kind(initial_df, "census")
    repeated_pairs_df = filter_by_kind(initial_df, "menu", "menu keys")
    lexicon_df, (n_singletons, n_doubletons, n_tokens, vocab_size) = run_superstep(
        _aggregate_key_counts, key_counts_df
    )
    discounts = sampler.discount_for(*pair_totals[:2]), sampler.discount_for(
        n_singletons, n_doubletons
    )
    model = _ModelParams(sampler, word_blocks, n_tokens, vocab_size, *discounts)

    # Initialize the chain with one table per dish, which is equivalent to the Kneser-Ney model.
    contexts_df = initial_df
    sweep = _SweepTotals(-1, 0, vocab_size)
    sweeps, table_count_dfs, summary_dfs = [], [], []
    for sweep_number in range(sampler.burn_in + sampler.samples + 1):
        parent_df, totals = run_superstep(
            partial(_sample_parent_tables, model, sweep),
            lexicon_df,
            filter_by_kind(contexts_df, "tables"),
        )
        sweep = _SweepTotals(sweep_number, *totals[:2])
        if sweep_number > sampler.burn_in:
            sweeps.append(sweep)
            table_count_dfs.append(filter_by_kind(contexts_df, f"seats {sweep_number}"))
            summary_dfs.append(filter_by_kind(parent_df, f"summary {sweep_number}"))
        if len(sweeps) < sampler.samples:
            masses_df = filter_by_kind(parent_df, "masses")
            contexts_df, _ = run_superstep(
                partial(_sample_context_tables, model, sweep),
                repeated_pairs_df,
                masses_df,
            )

    key_stats_df, _ = run_superstep(
        partial(_emit_key_stats, sweeps), key_counts_df, lexicon_df, *summary_dfs
    )
    predictions_df, _ = run_superstep(
        partial(_predict_pair_probabilities, model, sweeps),
        pairs_df,
        key_stats_df,
        *table_count_dfs,
    )

    def score_block(messages: pa.Table) -> pa.Table:
        return _score_documents(model, Inbox(messages))

    inboxes = group_by_recipient(
        filter_by_kind(text_blocks_df, "documents", "uses", "users"), predictions_df
    )
    scores_df = inboxes.applyInArrow(score_block, _SCORES_SCHEMA)
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _fingerprints(words: Words) -> np.ndarray:
    """Return word hashes that exceed all ranks and leave one bit for the target/context flag."""
    return (words.hashes() >> 3).view(np.int64) | 1 << 61


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each block's documents, with `n_tokens`, and its concatenated token fingerprints."""
    documents, tokens = [], []
    for batch in slice_batches(batches):
        words = split_words(batch["text"], LOWERCASE_TRANSLATION)
        tokens.append(np.insert(_fingerprints(words), words.offsets[1:], _END_TOKEN))
        documents.append(
            batch.drop_columns("text").append_column("n_tokens", words.counts() + 1)
        )
        if sum(map(len, tokens)) >= block_tokens:
            block = pa.Table.from_batches(documents), np.concatenate(tokens)
            documents, tokens = [], []
            yield block
    if documents:
        yield pa.Table.from_batches(documents), np.concatenate(tokens)


def _find_frequent_words(texts_df: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Return sorted fingerprints of frequent words, their approximate counts, and the token total.

    Fewer than `MAX_SHORT_CODES` words are returned. They are used only to reduce shuffle size and
    skew; the model computes its own counts for every word.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], LOWERCASE_TRANSLATION)
            counts = np.bincount(words.codes)
            repeated_words = _fingerprints(
                split_words(words.vocabulary.filter(counts > 1))
            )
            yield pa.record_batch({"word": repeated_words, "uses": counts[counts > 1]})
            yield pa.record_batch(
                {"word": [_END_TOKEN, None], "uses": [len(batch), (counts == 1).sum()]}
            )

    counts_df = texts_df.select("text").mapInArrow(
        count_words, "word bigint, uses bigint"
    )
    counts_df = counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    counts_df, metrics = store_with_metrics(counts_df, tokens=F.sum("uses"))
    counts_df = counts_df.filter("word IS NOT NULL").withColumn(
        "octave", F.floor(F.log2("uses"))
    )
    log2_buckets = sorted(counts_df.groupBy("octave").count().collect(), reverse=True)
    n_top_buckets = sum(
        np.cumsum([n_words for _, n_words in log2_buckets]) < MAX_SHORT_CODES
    )
    frequent_words = counts_df.filter(
        F.col("octave").isin([bucket for bucket, _ in log2_buckets[:n_top_buckets]])
    )
    frequent_words = frequent_words.select("word", "uses").toArrow().sort_by("word")
    return (
        frequent_words["word"].to_numpy(),
        frequent_words["uses"].to_numpy(),
        metrics["tokens"] or 0,
    )


def _count_pairs(texts_df: DataFrame, block_tokens: int) -> tuple[DataFrame, int]:
    """Count bigrams per text block, returning the stored messages and the number of pair blocks.

    Bigrams are partitioned by target word. Frequent targets are salted by context to reduce skew.
    """
    frequent_words, word_counts, n_tokens = _find_frequent_words(texts_df)
    pair_blocks = max(1, math.ceil(n_tokens / block_tokens))
    ranks = np.argsort(np.argsort(-word_counts, kind="stable")) + 1
    lookup_bc = texts_df.sparkSession.sparkContext.broadcast(
        (frequent_words, ranks, 1 + 64 * word_counts // block_tokens)
    )

    def emit_messages(
        block_id: int, documents: pa.Table, tokens: np.ndarray
    ) -> Iterator[BlockMessage]:
        codes, targets = factorize(tokens)
        hashes = mix64(codes.view(np.uint64)) >> 1
        salt_buckets = np.ones(len(codes), np.uint64)
        frequent_idx, lookup_idx = find_sorted_matches(lookup_bc.value[0], codes)
        codes[frequent_idx], salt_buckets[frequent_idx] = (
            lookup_bc.value[1][lookup_idx],
            lookup_bc.value[2][lookup_idx],
        )
        code_order = np.argsort(codes)
        codes = codes[code_order]
        hashes = hashes[code_order]
        salt_buckets = salt_buckets[code_order]
        targets = np.argsort(code_order)[targets]

        # A text's first context is the preceding end token. The block also finishes with an end
        # token, which np.roll wraps around for the first text.
        pairs, order = sort_with_indices(targets * len(codes) + np.roll(targets, 1))
        starts = run_starts(pairs)
        pair_counts = np.diff(starts, append=len(order))
        targets, contexts = np.divmod(pairs[starts], len(codes))
        recipients = (
            hashes[targets] + hashes[contexts] % salt_buckets[targets]
        ) % pair_blocks

        doc_ids = documents["doc_id"]
        held_out = documents["held_out"].to_numpy()
        doc_indices = np.repeat(
            np.arange(len(doc_ids), dtype=np.int32), documents["n_tokens"]
        )[order]
        train_counts = np.diff(
            np.cumsum(~held_out[doc_indices])[starts + pair_counts - 1], prepend=0
        )
        yield from partition_by_recipient(
            "pairs", recipients, [codes[targets], codes[contexts], train_counts]
        )
        yield BlockMessage(
            "uses", block_id, [pair_counts[argsort_by_recipient(recipients)]]
        )
        yield BlockMessage(
            "users",
            block_id,
            [doc_indices[argsort_by_recipient(np.repeat(recipients, pair_counts))]],
        )
        is_null_id = doc_ids.is_null().to_numpy()
        yield BlockMessage(
            "documents",
            block_id,
            [doc_ids.fill_null(0).to_numpy(), is_null_id, held_out],
        )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block_data in enumerate(
            _iter_text_blocks(batches, block_tokens), first_block_id
        ):
            yield from to_arrow_table(
                block_id, emit_messages(block_id, *block_data)
            ).to_batches()

    return (
        store(texts_df.mapInArrow(count_partition_pairs, MESSAGE_SCHEMA)),
        pair_blocks,
    )


class _PairBlock(NamedTuple):
    """The distinct bigrams of a pair block. A key is twice the word code, plus 1 for a target."""

    keys: np.ndarray
    ends: np.ndarray
    """Two rows of indices into `keys`: the target and the context of each bigram."""
    customers: np.ndarray
    received: np.ndarray
    """For each received entry, the index of its deduplicated bigram."""

    @classmethod
    def merged(cls, inbox: Inbox) -> _PairBlock:
        entries = inbox.read("pairs", 3)
        (target_codes, targets), (context_codes, contexts) = map(factorize, entries[:2])
        pairs, order = sort_with_indices(targets * len(context_codes) + contexts)
        is_first = np.diff(pairs, prepend=-1) > 0
        pair_indices = np.empty_like(order)
        pair_indices[order] = np.cumsum(is_first) - 1
        targets, contexts = np.divmod(pairs[is_first], len(context_codes))
        return cls(
            np.concatenate([2 * target_codes + 1, 2 * context_codes]),
            np.stack([targets, contexts + len(target_codes)]),
            _scatter_add(pair_indices, entries[2], len(targets)),
            pair_indices,
        )


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by index, broadcasting them across rows if `indices` is two-dimensional."""
    values = np.broadcast_to(values, indices.shape)
    return np.bincount(indices.ravel(), values.ravel(), size).astype(np.int64)


def _assign_word_block(keys: np.ndarray, word_blocks: int) -> np.ndarray:
    return mix64(keys.view(np.uint64)) % word_blocks


def _init_restaurants(word_blocks: int, inbox: Inbox) -> Iterator[BlockMessage]:
    """Emit per-key customer and bigram counts. Only repeated bigrams need their tables sampled."""
    keys, key_indices, customers, _ = _PairBlock.merged(inbox)
    key_counts = [
        _scatter_add(key_indices, values, len(keys))
        for values in (customers, customers > 0)
    ]
    yield from partition_by_recipient(
        "census", _assign_word_block(keys, word_blocks), [keys, *key_counts]
    )

    is_repeated = customers > 1
    active_idx, key_indices = np.unique(
        key_indices[:, is_repeated], return_inverse=True
    )
    totals = [(customers == 1).sum(), (customers == 2).sum()]
    yield BlockMessage(
        "menu",
        inbox.block,
        [*key_indices.reshape(2, -1), customers[is_repeated]],
        totals,
    )
    yield BlockMessage("menu keys", inbox.block, [keys[active_idx]])
    yield from partition_by_recipient(
        "tables",
        _assign_word_block(keys[active_idx], word_blocks),
        [keys[active_idx], 0 * active_idx],
    )


def _aggregate_key_counts(inbox: Inbox) -> Iterator[BlockMessage]:
    received_keys, *partial_counts = inbox.read("census", 3)
    keys, key_indices = np.unique(received_keys, return_inverse=True)
    customers, pair_counts = (
        _scatter_add(key_indices, counts, len(keys)) for counts in partial_counts
    )
    is_target = keys % 2 == 1
    totals = [
        values[is_target].sum()
        for values in (pair_counts == 1, pair_counts == 2, customers, customers > 0)
    ]
    yield BlockMessage("lexicon", inbox.block, [keys, customers, pair_counts], totals)


def _sample_parent_tables(
    model: _ModelParams, last: _SweepTotals, inbox: Inbox
) -> Iterator[BlockMessage]:
    """Aggregate context tables, then sample the parent tables and the next sweep's masses."""
    keys, customers, pair_counts = inbox.read("lexicon", 3)
    requested, extra_tables = inbox.read("tables", 2)
    requested = np.searchsorted(keys, requested)
    tables = pair_counts + _scatter_add(requested, extra_tables, len(keys))
    is_target = keys % 2 == 1

    rng = np.random.default_rng([model.sampler.seed, 0, last.number + 1, inbox.block])
    base_weight = model.parent_reserve(last.tables)
    log_weights = np.full(len(keys), math.log(base_weight))
    parent_tables = sample_table_counts(
        tables * is_target, log_weights, model.parent_discount, rng
    )
    extra_customers = customers - tables
    totals = [tables[is_target].sum(), parent_tables.sum()]
    yield BlockMessage(
        f"summary {last.number + 1}",
        inbox.block,
        [extra_customers, parent_tables],
        totals,
    )

    target_shape = tables - model.parent_discount * parent_tables
    context_shape = tables + model.sampler.concentration / model.context_discount
    gamma_samples = rng.gamma(np.where(is_target, target_shape, context_shape))
    masses = np.where(
        is_target, gamma_samples + base_weight, gamma_samples * model.context_discount
    )
    yield from inbox.answer(
        "tables", "masses", [np.rint(np.log(masses[requested]) * _MASS_UNITS)]
    )


def _sample_context_tables(
    model: _ModelParams, last: _SweepTotals, inbox: Inbox
) -> Iterator[BlockMessage]:
    """Sample each repeated bigram's table count and emit the number of tables beyond the first."""
    (keys,), repeated_pairs = inbox.read("menu keys", 1), inbox.read("menu", 3)
    key_blocks = _assign_word_block(keys, model.word_blocks)
    (log_masses,) = inbox.answers("masses", 1, key_blocks) / _MASS_UNITS
    log_weights = log_masses[repeated_pairs[:2]].sum(axis=0)
    log_weights -= math.log(model.sampler.concentration + last.customers)
    rng = np.random.default_rng([model.sampler.seed, 1, last.number + 1, inbox.block])
    extra_tables = (
        sample_table_counts(repeated_pairs[2], log_weights, model.context_discount, rng)
        - 1
    )
    yield BlockMessage(f"seats {last.number + 1}", inbox.block, [extra_tables])
    yield from partition_by_recipient(
        "tables",
        key_blocks,
        [keys, _scatter_add(repeated_pairs[:2], extra_tables, len(keys))],
    )


def _emit_key_stats(
    sweeps: Sequence[_SweepTotals], inbox: Inbox
) -> Iterator[BlockMessage]:
    """Send each pair block its keys' customer counts and their summaries from retained sweeps."""
    keys, customers, _ = inbox.read("lexicon", 3)
    requested = np.searchsorted(keys, inbox.read("census", 3)[0])
    summaries = [
        column
        for sweep in sweeps
        for column in inbox.read(f"summary {sweep.number}", 2)
    ]
    key_stats = [column[requested] for column in [customers, *summaries]]
    yield from inbox.answer("census", "report", key_stats)


def _predict_pair_probabilities(
    model: _ModelParams, sweeps: Sequence[_SweepTotals], inbox: Inbox
) -> Iterator[BlockMessage]:
    """Emit each bigram's sweep-averaged probability as a surprisal, with its target word count."""
    keys, (targets, contexts), customers, pair_indices = _PairBlock.merged(inbox)
    key_blocks = _assign_word_block(keys, model.word_blocks)
    key_counts, *summaries = inbox.answers("report", 1 + 2 * len(sweeps), key_blocks)
    concentration = model.sampler.concentration
    weight = np.zeros(len(customers))
    for sweep, extra_customers, parent_tables in zip(
        sweeps, summaries[::2], summaries[1::2]
    ):
        tables = key_counts - extra_customers
        pair_tables = np.minimum(customers, 1)
        pair_tables[customers > 1] += inbox.read(f"seats {sweep.number}", 1)[0]
        parent_weight = (
            tables
            - model.parent_discount * parent_tables
            + model.parent_reserve(sweep.tables)
        )
        backoff_weight = (concentration + model.context_discount * tables) / (
            concentration + sweep.customers
        )
        weight += customers - model.context_discount * pair_tables
        weight += backoff_weight[contexts] * parent_weight[targets]
    probability = weight / len(sweeps) / (concentration + key_counts[contexts])
    surprisal = np.rint(-np.log10(probability) * _SCORE_UNITS)
    yield from inbox.answer(
        "pairs",
        "predictions",
        [surprisal[pair_indices], key_counts[targets][pair_indices]],
    )


def _score_documents(model: _ModelParams, inbox: Inbox) -> pa.Table:
    doc_ids, is_null_id, held_out = inbox.read("documents", 3)
    (pair_counts,), (doc_indices,) = inbox.read("uses", 1), inbox.read("users", 1)
    surprisal, target_counts = inbox.read("predictions", 2)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, np.repeat(values, pair_counts))

    unigram_probs = (target_counts + 0.5) / (
        model.tokens + 0.5 * (model.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "held_out": held_out > 0,
            "n_tokens": np.bincount(doc_indices),
            "n_known": sum_by_document(target_counts > 0).astype(np.int64),
            "train_tokens": np.full(len(doc_ids), model.tokens),
            "base_score": sum_by_document(np.log10(unigram_probs)),
            "score": sum_by_document(-surprisal) / _SCORE_UNITS,
        }
    )
