"""Language identification using a string kernel with the Nyström approximation.

The blended-spectrum presence kernel counts the distinct character n-grams shared by two texts, up
to a maximum length, and is normalized so that self-similarity is 1. A one-vs-rest kernel ridge
regression is fitted per language, using a few landmark texts as the basis instead of all examples.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import arrays
from hoplake.llm.rows import with_struct_fields
from hoplake.llm.samples import sample_by_label
from hoplake.llm.text import sanitized_text

UNDETERMINED = "und"

# N-grams are hashed to this many bits to bound the model size. The remaining bits of a 32-bit word
# are enough to hold a text's index within its chunk.
_NGRAM_HASH_BITS = 22
_COLUMNS_PER_BLOCK = 2048
# The regression value of an implicit "other" class, so a text unlike any known language scores low.
_SCORE_SMOOTHING = 0.02


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Training settings. The sample is capped at `max_examples` and about `max_example_bytes`."""

    longest_gram: int = 4
    landmarks: int = 384
    ridge: float = 0.01
    max_examples: int = 3000
    max_example_bytes: int = 8 << 20


class _PresenceMatrix(NamedTuple):
    """A sparse matrix with one L2-normalized row per text and one column per hashed n-gram."""

    offsets: np.ndarray
    grams: np.ndarray

    def scales(self) -> np.ndarray:
        return 1 / np.sqrt(np.diff(self.offsets))


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model. `weights` has a row per landmark n-gram in `grams` and a column per language.

    `weights` is the transposed landmark presence matrix times the regression coefficients, so a
    single matrix product both evaluates the kernel against all landmarks and applies them.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    longest_gram: int


def fit_language_classifier(
    docs: DataFrame, settings: KernelRidgeConfig = KernelRidgeConfig()
) -> LanguageClassifier:
    """Fit a classifier on `text` and `lang`, skipping rows with no language label or no letters."""
    examples = docs.select(sanitized_text().alias("text"), F.col("lang").alias("label"))
    examples = examples.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "weight", F.lit(1)
    )
    limits = settings.max_examples, settings.max_example_bytes
    sample = sample_by_label(examples, "text", *limits).toArrow()
    if not sample.num_rows:
        return LanguageClassifier(
            [UNDETERMINED], np.empty(0, np.int32), np.empty((0, 1)), 1
        )
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    matrices = [
        _build_presence_matrix(texts[chunk], settings.longest_gram)[0]
        for chunk in arrays.chunk_slices(texts)
    ]
    presence = _PresenceMatrix(
        arrays.lengths_to_offsets(
            np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
        ),
        np.concatenate([matrix.grams for matrix in matrices]),
    )

    landmarks = _select_balanced_indices(labels, settings.landmarks)
    sizes = np.diff(presence.offsets)[landmarks]
    landmark_ngrams = presence.grams[
        arrays.concat_ranges(presence.offsets[landmarks], sizes)
    ]
    ngrams, columns = np.unique(landmark_ngrams, return_inverse=True)
    kernel = _compute_kernel(presence, landmarks, ngrams)
    coefficients = _fit_nystrom_ridge(
        kernel, landmarks, np.eye(len(languages))[labels], settings.ridge
    )
    scaled = coefficients * presence.scales()[landmarks, None]
    weights = np.column_stack(
        [np.bincount(columns, np.repeat(coef, sizes)) for coef in scaled.T]
    )
    return LanguageClassifier(
        languages.tolist(), ngrams, weights, settings.longest_gram
    )


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and `score`, that language's share (0 to 1) of the regression values.

    A text that is null or has no letters is labelled "und" with score 0, as is every text if the
    training set was empty. Ties go to the language that sorts first. Rows are scored independently,
    and long texts are not truncated. Empty input produces empty output, and existing columns with
    the output names are overwritten.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows that `identify_languages` scores above `min_score`, without adding columns."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"] > min_score
    )


def _prediction_column(spark: SparkSession, model: LanguageClassifier) -> Column:
    # Row 0 is reserved for out-of-vocabulary n-grams, which occur in no landmark.
    ngram_to_row = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    ngram_to_row[model.grams] = np.arange(1, len(model.grams) + 1)
    weights = np.pad(model.weights, ((1, 0), (0, 0))).astype(np.float32)
    broadcast_model = spark.sparkContext.broadcast(
        (model.languages, ngram_to_row, weights, model.longest_gram)
    )
    return arrays.map_text_chunks(
        lambda texts: _predict(texts, *broadcast_model.value),
        "lang_pred string, score double",
    )


def _predict(
    texts: pa.Array,
    languages: list[str],
    ngram_to_row: np.ndarray,
    weights: np.ndarray,
    max_n: int,
) -> pa.Array:
    presence, has_letter = _build_presence_matrix(texts, max_n)
    ngram_weights = weights.take(ngram_to_row.take(presence.grams), axis=0)
    raw_scores = (
        np.add.reduceat(ngram_weights, presence.offsets[:-1])
        * presence.scales()[:, None]
    )
    language = np.where(
        has_letter, np.take(languages, raw_scores.argmax(axis=1)), UNDETERMINED
    )
    clipped_scores = raw_scores.clip(min=0) * (language != UNDETERMINED)[:, None]
    score = clipped_scores.max(axis=1) / (clipped_scores.sum(axis=1) + _SCORE_SMOOTHING)
    return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def _build_presence_matrix(
    texts: pa.Array, max_n: int
) -> tuple[_PresenceMatrix, np.ndarray]:
    """Return a chunk's n-gram presence matrix and a mask of the texts that contain a letter.

    Text is lowercased, and each run of characters between words is collapsed to a single space.
    """
    codepoints, offsets = arrays.code_points(pc.utf8_lower(texts), " ", " ")
    has_letter = np.logical_or.reduceat(
        arrays.in_unicode_categories(codepoints, "L"), offsets[:-1]
    )
    in_word = arrays.in_unicode_categories(codepoints, "LM")
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    codepoints = np.where(in_word, codepoints, ord(" "))[keep_mask]
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS, lengths
    )

    entries = []
    for end_offset, hashes in enumerate(
        arrays.ngram_hashes(codepoints, max_n, np.uint64)
    ):
        packed = row_bits | (hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).astype(
            np.uint32
        )
        end_row_bits = row_bits[end_offset:]
        entries.append(
            packed[: len(end_row_bits)][row_bits[: len(end_row_bits)] == end_row_bits]
        )
    entries = arrays.sorted_distinct(np.concatenate(entries))
    offsets = np.append(
        np.flatnonzero(arrays.is_run_start(entries >> _NGRAM_HASH_BITS)), len(entries)
    )
    return (
        _PresenceMatrix(
            offsets, (entries & ((1 << _NGRAM_HASH_BITS) - 1)).view(np.int32)
        ),
        has_letter,
    )


def _select_balanced_indices(labels: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` example indices, round-robin across labels, earliest examples first."""
    label_order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    return label_order[
        np.argsort(arrays.concat_ranges(np.zeros_like(sizes), sizes), kind="stable")[
            :count
        ]
    ]


def _compute_kernel(
    presence: _PresenceMatrix, landmarks: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix in dense blocks of the landmarks' `ngrams`."""
    ngram_to_column = np.full(1 << _NGRAM_HASH_BITS, -1, np.int32)
    ngram_to_column[ngrams] = np.arange(len(ngrams))
    block_ids, columns = np.divmod(ngram_to_column[presence.grams], _COLUMNS_PER_BLOCK)
    rows = arrays.owners(presence.offsets).astype(np.int32)
    scales = presence.scales()
    shared_counts = np.zeros((len(scales), len(landmarks)))
    for block_id in range(block_ids.max() + 1):
        entries = np.flatnonzero(block_ids == block_id)
        dense = np.zeros((len(scales), _COLUMNS_PER_BLOCK), np.float32)
        dense[rows[entries], columns[entries]] = 1
        shared_counts += dense @ dense[landmarks].T
    return shared_counts * np.outer(scales, scales[landmarks])


def _fit_nystrom_ridge(
    kernel: np.ndarray, landmarks: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Return coefficients per landmark and target from ridge regression on the whitened kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmarks])
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel @ whitening
    normal_matrix = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)
