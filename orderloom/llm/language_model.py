"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Each history seen in training is a state. It has an arc for every token that followed it, and a
failure arc to the history without its oldest token (Allauzen, Mohri and Roark, "Generalized
algorithms for constructing statistical language models", 2003). Smoothing uses a Dirichlet prior:

    P(w | h) = (c(h w) + a(h) P(w | shorter h)) / (c(h) + a(h)),  a(h) = smoothing * sqrt(1 + c(h))
    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))

The prior grows with a history's count at roughly the same rate as its number of distinct
successors. The model is not pruned, so the full automaton is never materialised: each block of
texts fetches the corpus counts for its own n-grams and builds only the part reachable from its
texts. N-grams are identified by 64-bit hash keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from orderloom.llm.arrays import (
    hash_all,
    run_start_mask,
    segment_positions,
    mix64,
    split_words,
)
from orderloom.llm.blocks import (
    KEY_COUNTS_SCHEMA,
    Blocks,
    shard_key_counts,
    read_counts,
    read_keys,
    unpack_counts,
)
from orderloom.llm.workers import iter_chunks, repartition_round_robin, encode_utf8

# Texts are lowercased, so no word collides with this token. It also serves as the start token.
END = b"END"
ROOT = 0
LANE_TOKENS = 256
SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 2,
    smoothing: float = 300.0,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each output
    row has `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens` (N), and
    the text's log10 probability under the unigram (`base_score`) and full (`score`) models.

    A null text is treated as empty and has only the end token. Long texts are not truncated.
    Duplicate rows and null ids are processed like any other row, and a null `held_out` is treated
    as false. With no training rows, every token is out of vocabulary, so all scores are 0. Other
    columns are ignored, and empty input produces empty output.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("The order and the smoothing must be positive.")
    docs = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    blocks = Blocks(docs, block_bytes)
    train_tokens, vocab_size = _count_training_tokens(
        docs.filter("NOT held_out"), blocks.count, 2 * block_bytes
    )

    def count_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _NGrams(block["text"], order)
        counts = ngrams.count(~block["held_out"].to_numpy())
        sort_indices = np.argsort(ngrams.keys)
        return ngrams.keys[sort_indices], counts[sort_indices]

    def score_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        ngrams = _NGrams(block["text"], order)
        counts = np.empty(len(ngrams.keys), np.int64)
        counts[np.argsort(ngrams.keys)] = read_counts(messages)
        unigram_counts = counts[ngrams.levels[0]]
        unigram_probs = (unigram_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        weights = _Automaton(ngrams, counts, unigram_probs, smoothing).traverse(
            ngrams.tokens
        )

        def sum_per_text(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(ngrams.owners, values, len(block))

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": sum_per_text(),
                "n_known": sum_per_text((unigram_counts > 0)[ngrams.tokens]).astype(
                    np.int64
                ),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": sum_per_text(np.log10(unigram_probs)[ngrams.tokens]),
                "score": sum_per_text(weights),
            }
        )

    schema = f"doc_id {docs.dtypes[0][1]}, held_out boolean, {SCORES_SCHEMA}"
    return blocks.receive(blocks.corpus_counts(count_ngrams), score_block, schema)


def _count_training_tokens(
    docs: DataFrame, num_shards: int, chunk_bytes: int
) -> tuple[int, int]:
    """Return the total and distinct token counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_chunks(batch[0], chunk_bytes)
        ):
            words = split_words(_append_end_tokens(texts))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            keys = hash_all(words.vocabulary)[counts > 0]
            counts = counts[counts > 0]
            sort_indices = np.argsort(keys)
            yield from shard_key_counts(
                keys[sort_indices], counts[sort_indices], num_shards
            ).to_batches()

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        num_distinct = run_start_mask(np.sort(read_keys(shard))).sum()
        return pa.table(
            {"tokens": [unpack_counts(shard).sum()], "different": [num_distinct]}
        )

    partial_counts = docs.select(encode_utf8().alias("text")).mapInArrow(
        count_words, KEY_COUNTS_SCHEMA
    )
    shard_groups = repartition_round_robin(partial_counts, "shard", num_shards).groupBy(
        "shard"
    )
    totals = (
        shard_groups.applyInArrow(aggregate_shard, "tokens long, different long")
        .groupBy()
        .sum()
        .first()
    )
    return totals[0] or 0, totals[1] or 0


def _append_end_tokens(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array(
        [text.lower() + b" " + END for text in texts.to_pylist()], pa.binary()
    )


class _NGrams:
    """Distinct n-grams in a batch of texts, with ids ordered by length, history, then last token.

    Id 0 is the empty n-gram. For each n-gram, `history` is the id of its prefix (without the last
    token), `label` is its last token, and `shorter` is the id of its backoff suffix (without the
    first token). `levels[k]` is the id range of the n-grams of length k + 1.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int):
        self.tokens, self.owners, vocabulary = split_words(_append_end_tokens(texts))
        self.width, self.end = len(vocabulary), int(self.tokens[-1])
        word_keys = hash_all(vocabulary)
        self.keys = np.append(np.uint64(0), word_keys)
        self.label = np.arange(-1, self.width, dtype=np.int32)
        self.history = self.shorter = np.zeros(len(self.keys), np.int32)
        self.levels = [slice(1, len(self.keys))]
        self._ending_at = [self.tokens + 1]
        positions = segment_positions(np.bincount(self.owners))
        for length in range(2, order + 1):
            self._add_level(positions >= length - 2, positions == 0, word_keys)

    def _add_level(
        self, has_context: np.ndarray, is_first: np.ndarray, word_keys: np.ndarray
    ) -> None:
        lower_order_ids = self._ending_at[-1]
        id_offset = len(self.keys)
        prefix_ids = np.where(
            is_first, self.end + 1, np.roll(lower_order_ids, 1)
        ).astype(np.int64)
        arcs, inverse = np.unique(
            (prefix_ids * self.width + self.tokens)[has_context], return_inverse=True
        )
        history, label = (part.astype(np.int32) for part in np.divmod(arcs, self.width))
        suffix_ids = np.empty(len(arcs), np.int32)
        suffix_ids[inverse] = lower_order_ids[has_context]
        self.keys = np.append(
            self.keys, mix64(mix64(self.keys[history]) + word_keys[label])
        )
        self.history = np.append(self.history, history)
        self.label = np.append(self.label, label)
        self.shorter = np.append(self.shorter, suffix_ids)
        self.levels.append(slice(id_offset, len(self.keys)))
        self._ending_at.append(np.zeros_like(lower_order_ids))
        self._ending_at[-1][has_context] = id_offset + inverse

    def count(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram in the texts selected by `text_mask`."""
        token_mask = text_mask[self.owners]
        return sum(
            np.bincount(ids[token_mask], minlength=len(self.keys))
            for ids in self._ending_at
        )


class _Automaton:
    """Backoff automaton over the subset of `ngrams` seen in training, with log10 weights."""

    def __init__(
        self,
        ngrams: _NGrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: float,
    ):
        self.width = ngrams.width
        self.end = ngrams.end
        self.memory = len(ngrams.levels) - 1
        highest_order = ngrams.levels[-1]
        history_counts = counts[: highest_order.start]
        prior = smoothing * np.sqrt(1 + history_counts)
        self.failure_target = ngrams.shorter
        self.failure_weight = np.log10(prior / (history_counts + prior))

        probs = np.ones(len(counts))
        probs[ngrams.levels[0]] = unigram_probs
        for level in ngrams.levels[1:]:
            state = ngrams.history[level]
            smoothed = counts[level] + prior[state] * probs[ngrams.shorter[level]]
            probs[level] = smoothed / (history_counts + prior)[state]

        target = np.where(counts > 0, np.arange(len(counts)), ROOT)
        target[highest_order] = ngrams.shorter[highest_order]
        target[ngrams.label == self.end] = target[self.end + 1]

        # The root accepts every token; out-of-vocabulary tokens loop back to it.
        is_arc = counts > 0
        is_arc[ROOT], is_arc[ngrams.levels[0]] = False, True
        self.arcs = (ngrams.history.astype(np.int64) * self.width + ngrams.label)[
            is_arc
        ]
        self.target = target[is_arc]
        self.weight = np.log10(probs[is_arc])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a left-to-right traversal.

        The sequence is split into lanes that advance in lockstep. Each lane warms up on the few
        preceding tokens, so it starts in exactly the state where the previous lane ends.
        """
        padded = np.pad(tokens, (self.memory, LANE_TOKENS), constant_values=self.end)
        cursors = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(cursors), ROOT)
        weights = np.empty((self.memory + LANE_TOKENS, len(cursors)))
        for step in range(len(weights)):
            weights[step] = self._advance(states, padded[cursors + step])
        return weights[self.memory :].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token is accepted."""
        weights = np.zeros(len(states))
        # Look up arcs in sorted order for CPU cache locality.
        pending = np.argsort(states * self.width + tokens)
        while len(pending):
            current = states[pending]
            arc_keys = current * self.width + tokens[pending]
            arc = np.minimum(np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1)
            found = self.arcs[arc] == arc_keys
            weights[pending] += np.where(
                found, self.weight[arc], self.failure_weight[current]
            )
            states[pending] = np.where(
                found, self.target[arc], self.failure_target[current]
            )
            pending = pending[~found]
        return weights
