"""Document quality scoring with k-nearest neighbours (k-NN) and latent semantic analysis.

Each text is represented as a bag of hashed terms: words, word shapes (``Xx,`` for ``Hello,``), and
the shapes of words that end an n-gram seen earlier in the text. Terms are weighted by inverse
document frequency (IDF) and projected onto the top singular vectors of the training texts. The
training vectors are broadcast, and documents are scored in batches by exact, brute-force search.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.frames import Batches, map_batches, ship_library, sum_vectors
from martwright.session import materialize

WORD_TERMS = 768
SHAPE_TERMS = 128
N_TERMS = WORD_TERMS + 2 * SHAPE_TERMS
PHRASE_WORDS = 3
# Maps runs of uppercase letters, other letters and digits to their word shape symbols.
SHAPE_CLASSES = {r"\p{Lu}+": "X", r"[\p{Ll}\p{Lo}\p{M}]+": "x", r"\p{N}+": "0"}
BLOCK_ROWS = 256
EXAMPLES_PER_TASK = 2048
MAX_EXAMPLES = 16_384


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN model: the latent projection, and the training unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = embed(texts, self.projection) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        similarities *= similarities >= np.partition(similarities, kth, axis=1)[
            :, [kth]
        ].clip(min=0)
        pos_votes, neg_votes = (
            similarities @ np.stack([self.labels, 1 - self.labels], axis=1)
        ).T.astype(float)
        prior = np.full(len(texts), float(self.labels.mean()))
        return np.divide(
            pos_votes, pos_votes + neg_votes, out=prior, where=pos_votes + neg_votes > 0
        )


def fit_knn(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    neighbours: int = 15,
) -> KnnModel:
    """Fit a k-NN model on the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. This bounds the
    data that is collected and broadcast: 3 MB of vectors by default.

    Labels with a null id or value are ignored, and multiple labels for one id are averaged. A label
    applies to every document with its id, but duplicate rows count as one example. With no training
    examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    examples = materialize(
        examples.repartition(max(1, max_examples // EXAMPLES_PER_TASK))
    )
    term_stats = sum_vectors(
        examples, _compute_term_statistics, 1 + N_TERMS + N_TERMS**2
    )
    projection = _compute_latent_projection(term_stats, dimensions)
    schema = "doc_id bigint, label double, vector binary"
    embedded = map_batches(examples, partial(_embed_examples, projection), schema)
    train_table = embedded.orderBy("doc_id", "vector").limit(max_examples).toArrow()
    train_vectors = arrays.unpack_binary(train_table["vector"], np.float32)[0].reshape(
        -1, dimensions
    )
    train_labels = train_table["label"].to_numpy().astype(np.float32)
    return KnnModel(projection, train_vectors.copy(), train_labels, neighbours)


def score_quality(docs: DataFrame, model: KnnModel) -> DataFrame:
    """Add or replace a ``score`` column, from 0 to 1, computed over each document's full text.

    The score depends only on the text, so identical texts get the same score. A text with no
    similar example, such as a null or empty one, gets the mean training label. Empty input returns
    no rows.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches(
            [pa.record_batch({"text": texts})], max_rows=BLOCK_ROWS
        )
        return pa.array(
            np.concatenate(
                [broadcast_model.value.score(batch["text"]) for batch in batches]
            )
        )

    return docs.withColumn("score", score_udf("text"))


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term frequencies (term count divided by word count)."""
    words = arrays.split_words(texts)
    doc_indices = arrays.counts_to_segment_ids(words.counts)
    shapes = words.distinct
    for pattern, symbol in SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_terms = (
        WORD_TERMS + (arrays.hash_values(shapes) % SHAPE_TERMS).astype(int)[words.codes]
    )
    hashes = arrays.hash_values(pc.utf8_lower(words.distinct))
    word_terms = (hashes % WORD_TERMS).astype(int)[words.codes]
    repeat_ends = _find_repeated_phrase_ends(hashes[words.codes], doc_indices)
    row_offsets = doc_indices * N_TERMS
    flat_indices = [
        row_offsets + word_terms,
        row_offsets + shape_terms,
        (row_offsets + shape_terms)[repeat_ends] + SHAPE_TERMS,
    ]
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * N_TERMS)
    term_freqs = counts.reshape(-1, N_TERMS) / np.maximum(words.counts, 1)[:, None]
    return np.sqrt(term_freqs, dtype=np.float32)


def embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Embed texts as unit vectors in the latent space; texts with no words get a zero vector."""
    vectors = compute_term_frequencies(texts) @ projection
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-20)


def _find_repeated_phrase_ends(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    ends = np.arange(PHRASE_WORDS - 1, len(hashes))
    ends = ends[doc_indices[ends] == doc_indices[ends - PHRASE_WORDS + 1]]
    ngram_hashes = doc_indices[ends].astype(np.uint64)
    for offset in range(PHRASE_WORDS):
        ngram_hashes = ngram_hashes * arrays.GOLDEN_GAMMA + hashes[ends - offset]
    return ends[
        ~arrays.first_occurrence_mask(pa.array(ngram_hashes).dictionary_encode())
    ]


def _compute_term_statistics(batches: Batches) -> np.ndarray:
    """Return the text count, document frequencies and term Gram matrix as one flat vector."""
    n_texts = 0
    doc_freqs = np.zeros(N_TERMS)
    gram = np.zeros((N_TERMS, N_TERMS))
    for batch in arrays.slice_batches(batches, max_rows=BLOCK_ROWS):
        term_freqs = compute_term_frequencies(batch["text"]).astype(float)
        n_texts += len(batch)
        doc_freqs += (term_freqs > 0).sum(axis=0)
        gram += term_freqs.T @ term_freqs
    return np.concatenate([[n_texts], doc_freqs, gram.ravel()])


def _compute_latent_projection(term_stats: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors (the Gram matrix's eigenvectors) scaled by IDF."""
    n_texts, doc_freqs, gram = np.split(term_stats, [1, 1 + N_TERMS])
    idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))
    _, eigenvectors = np.linalg.eigh(
        gram.reshape(N_TERMS, N_TERMS) * np.outer(idf, idf)
    )
    return (idf[:, None] * eigenvectors[:, -dimensions:]).astype(np.float32)


def _embed_examples(projection: np.ndarray, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, max_rows=BLOCK_ROWS):
        vectors = [vector.tobytes() for vector in embed(batch["text"], projection)]
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "label": batch["label"], "vector": vectors}
        )
