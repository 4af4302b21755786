"""Score texts with a hidden Markov language model trained on the full corpus.

Tokens are words, with A-Z lowercased, plus one end token per text. States emit the most frequent
tokens directly. All others share one rare class, within which a token's probability is proportional
to its smoothed count. This keeps the model sent to tasks at a fixed size while the vocabulary is
unbounded: rare token counts stay in a DataFrame and are looked up with a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.frames import Batches, map_batches, sum_vectors
from martwright.llm.hmm import HiddenMarkovModel
from martwright.session import materialize, materialize_with_metrics

PSEUDOCOUNT = 0.5
END_TOKEN = ""
END, RARE, FIRST_WORD = range(3)
BLOCK_BYTES = 8 * arrays.MEBIBYTE
MAX_PENDING_COUNTS = 1_000_000
PARTIAL_SCORE_SCHEMA = """doc_id bigint, n_tokens bigint, frequent_log_counts double,
    symbol_score double, rare_words string"""


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, with each symbol's training count and number of token types.

    Symbols are the end token, the rare class (including unseen tokens), and the frequent words.
    """

    words: pa.Array
    counts: np.ndarray
    types: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        return self.counts + PSEUDOCOUNT * self.types

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every symbol id."""
        return np.min_scalar_type(len(self.counts) - 1)

    def symbols_of(self, words: arrays.EncodedWords) -> np.ndarray:
        """Map each word to its symbol id."""
        indices = (
            pc.index_in(words.distinct, self.words)
            .fill_null(RARE - FIRST_WORD)
            .to_numpy()
        )
        return (indices + FIRST_WORD).astype(self.symbol_type)[words.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its vocabulary, token ``counts`` (``token``, ``count``) and totals."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    vocabulary: Vocabulary
    states: HiddenMarkovModel


def train_language_model(
    docs: DataFrame,
    n_states: int = 8,
    iterations: int = 6,
    frequent_words: int = 65_000,
    piece_tokens: int = 1024,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens, then run ``iterations`` passes of Baum-Welch over the full corpus.

    Each pass sums expected counts across partitions. Texts are split into consecutive chunks of
    ``piece_tokens`` to bound task memory. A null or empty text contributes only its end token, and
    duplicate rows are all counted. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_tokens, "token string, count bigint")
    merged_counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts, totals = materialize_with_metrics(
        merged_counts, F.sum("count"), F.count("*")
    )
    n_tokens, n_types = (total or 0 for total in totals)
    vocabulary = _build_vocabulary(counts, n_tokens, n_types, frequent_words)

    encode = partial(_encode_chunks, vocabulary, piece_tokens)
    chunks = materialize(map_batches(texts, encode, "symbols binary"))
    model = HiddenMarkovModel.initial(vocabulary.weights, n_states, seed)
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, model, vocabulary.symbol_type)
        expected_counts = sum_vectors(chunks, e_step, model.n_parameters)
        model = model.reestimated(expected_counts, PSEUDOCOUNT * vocabulary.types)
    return LanguageModel(counts, n_tokens, n_types, vocabulary, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known`` (seen in training) and log10 likelihoods.

    ``score`` is the exact likelihood of the full text under the model, and ``base_score`` is the
    smoothed unigram baseline. A null or empty text is scored as just its end token. Each row is
    scored separately, regardless of its id. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scored = map_batches(
        texts,
        partial(_score_batches, model.vocabulary, model.states),
        PARTIAL_SCORE_SCHEMA,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Only rare words reach this join, so the training corpus's hot keys can't skew it.
    rare_stats = (
        scored.filter(F.col("rare_words") != "")
        .select("row", F.explode(F.split("rare_words", " ")).alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.count_if(F.isnull("count")).alias("n_unseen"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + PSEUDOCOUNT)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_total = float(np.log10(model.n_tokens + PSEUDOCOUNT * (model.n_types + 1)))
    log_rare_total = float(np.log10(model.vocabulary.weights[RARE]))
    n_tokens = F.col("n_tokens")
    rare_log_counts = F.col("rare_log_counts")
    n_unseen_end_tokens = int(model.n_tokens == 0)
    base_score = F.col("frequent_log_counts") + rare_log_counts - n_tokens * log_total
    return (
        scored.join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "n_unseen", "rare_log_counts"])
        .select(
            "doc_id",
            n_tokens,
            (n_tokens - F.col("n_unseen") - n_unseen_end_tokens).alias("n_known"),
            base_score.alias("base_score"),
            (
                F.col("symbol_score")
                + rare_log_counts
                - F.col("n_rare") * log_rare_total
            ).alias("score"),
        )
    )


def _tokenize(batch: pa.RecordBatch) -> arrays.EncodedWords:
    return arrays.split_words(pc.ascii_lower(batch["text"]))


def _count_tokens(batches: Batches) -> Batches:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("token", use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    pending = []
    for batch in arrays.slice_batches(batches, max_bytes=BLOCK_BYTES):
        words = _tokenize(batch)
        pending.append(
            pa.table({"token": words.distinct, "count": np.bincount(words.codes)})
        )
        pending.append(pa.table({"token": [END_TOKEN], "count": [len(batch)]}))
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _build_vocabulary(
    counts: DataFrame, n_tokens: int, n_types: int, size: int
) -> Vocabulary:
    """Select the top ``size`` words, sorting only those that reach a histogram-based count cutoff."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    top_bins = histogram.orderBy(F.desc("count")).limit(size + 1).toArrow()
    exceeds_size = np.cumsum(top_bins["tokens"].to_numpy()) > size
    min_count = int(top_bins["count"].to_numpy()[exceeds_size].max(initial=0))
    is_word = F.col("token") != END_TOKEN
    candidates = counts.filter(~is_word | (F.col("count") >= min_count))
    top_tokens = (
        candidates.orderBy(is_word, F.desc("count"), "token").limit(size + 1).toArrow()
    )
    top_counts = top_tokens["count"].to_numpy() if len(top_tokens) else np.zeros(1)
    return Vocabulary(
        words=top_tokens["token"][1:].combine_chunks(),
        counts=np.insert(top_counts, RARE, n_tokens - top_counts.sum()),
        types=np.insert(np.ones(len(top_counts)), RARE, n_types - len(top_tokens) + 1),
    )


def _append_end_symbols(
    symbols: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, np.cumsum(counts), END), counts + 1


def _encode_chunks(
    vocabulary: Vocabulary, piece_tokens: int, batches: Batches
) -> Batches:
    for batch in arrays.slice_batches(batches, max_bytes=BLOCK_BYTES):
        words = _tokenize(batch)
        symbols, lengths = _append_end_symbols(
            vocabulary.symbols_of(words), words.counts
        )
        n_chunks = -(-lengths // piece_tokens)
        doc_starts = np.repeat(arrays.counts_to_offsets(lengths)[:-1], n_chunks)
        chunk_offsets = np.append(
            doc_starts + arrays.concat_ranges(0, n_chunks) * piece_tokens, len(symbols)
        )
        yield pa.record_batch({"symbols": arrays.pack_binary(symbols, chunk_offsets)})


def _compute_expected_counts(
    model: HiddenMarkovModel, symbol_type: np.dtype, batches: Batches
) -> np.ndarray:
    total = np.zeros(model.n_parameters)
    for batch in arrays.slice_batches(batches, "symbols", 2 * arrays.MEBIBYTE):
        symbols, offsets = arrays.unpack_binary(batch["symbols"], symbol_type)
        total += model.expected_counts(symbols, np.diff(offsets))
    return total


def _score_batches(
    vocabulary: Vocabulary, model: HiddenMarkovModel, batches: Batches
) -> Batches:
    log_counts = np.log10(vocabulary.weights)
    log_counts[RARE] = 0
    for batch in arrays.slice_batches(batches, max_bytes=BLOCK_BYTES):
        words = _tokenize(batch)
        word_symbols = vocabulary.symbols_of(words)
        is_rare = word_symbols == RARE
        rare_offsets = arrays.counts_to_offsets(is_rare)[
            arrays.counts_to_offsets(words.counts)
        ]
        rare_words = arrays.to_list_array(
            words.distinct.take(words.codes[is_rare]), rare_offsets
        )
        symbols, lengths = _append_end_symbols(word_symbols, words.counts)
        doc_starts = arrays.counts_to_offsets(lengths)[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "frequent_log_counts": np.add.reduceat(log_counts[symbols], doc_starts),
                "symbol_score": model.log10_likelihoods(symbols, lengths),
                "rare_words": pc.binary_join(rare_words, " "),
            }
        )
