"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a binary classifier on character
n-grams. Codewords differ in half their bits, so decoding tolerates some classifier errors.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): a text's distance from a codeword is
the sum of the classifier losses, weighted by each classifier's reliability on that language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.frames import seeded_random_key, sample_per_group, with_struct_fields
from wardlens.llm.logistic import sigmoid
from wardlens.llm.tables import DOCUMENTS
from wardlens.llm.workers import make_arrow_udf, broadcast_cached_factory, utf8

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MAX_LANGUAGES = 256
# A prediction is ambiguous if the top two scores differ by less than this margin.
MIN_MARGIN = 0.5
SEED = 42

_MAX_NGRAM_SIZE = 4
_NGRAMS_PER_BATCH = 2**16
_BUCKET_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B1
_MAX_EXHAUSTIVE_LANGUAGES = 5
_EPOCHS = 3
_LEARNING_RATE = 0.5

NgramFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codewords`` (entries of -1 or 1) and ``reliability`` have shape (languages, bits). The
    classifier ``weights`` have shape (n-gram buckets, bits).
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language scores; the nearest codeword scores highest."""
        losses = np.logaddexp(0, -self.codewords * margins)
        distances = (self.reliability * losses).sum(axis=1)
        # Two codewords differ in half their bits, so twice the difference in distance is the mean
        # log-odds over those bits.
        scores = np.exp(2 * (distances.min() - distances))
        return scores / scores.sum()

    def predict(self, text: str, min_margin: float) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        scores = self.decode(
            _compute_margins(_extract_ngram_features(text), self.weights)
        )
        second_best, best = np.sort(np.append(scores, 0))[-2:].tolist()
        return self.languages[scores.argmax()], best, best - second_best < min_margin


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = DOCUMENTS.read(spark, sf_dir).withColumn("held_out", is_held_out)
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` to every row.

    Predictions depend only on the full ``text`` and replace existing columns with the same names.
    If the text is null or has no letters, or the model has no languages, the result is
    ``UNDETERMINED`` with score 0 and is flagged as ambiguous. Ties are broken by language label in
    code point order.
    """
    get_model = broadcast_cached_factory(
        documents.sparkSession, LanguageModel, *vars(model).values()
    )
    predict_udf = make_arrow_udf(
        lambda text: get_model().predict(text.decode(errors="replace"), min_margin),
        "lang_pred string, score double, ambiguous boolean",
    )
    return with_struct_fields(
        documents, predict_udf(utf8("text")), ["lang_pred", "score", "ambiguous"]
    )


def train_language_model(
    documents: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, seed: int = SEED
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples at most ``max_training_rows`` full texts, stratified with an equal quota per language so
    that rare languages are represented. Duplicate texts count once. Inputs with more than
    ``MAX_LANGUAGES`` languages are rejected, which caps the model size at 64 MiB.
    """
    labelled = documents.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = sorted(row["lang"] for row in language_rows)
    if len(languages) > min(MAX_LANGUAGES, max_training_rows):
        raise ValueError(
            f"Cannot learn over {min(MAX_LANGUAGES, max_training_rows)} languages"
        )

    quota = max_training_rows // max(len(languages), 1)
    sample = sample_per_group(
        labelled.withColumn("draw", seeded_random_key(seed, "text")), ["lang"], quota
    )
    examples, labels = _collect_training_features(sample, languages)
    codewords = build_codebook(len(languages))
    weights, reliability = _fit_bit_classifiers(examples, labels, codewords)
    return LanguageModel(languages, codewords, reliability, weights)


def build_codebook(n_languages: int) -> np.ndarray:
    """Build codewords that differ in at least half their bits, using an exhaustive code (one bit
    per binary split) for a few languages and the rows of a Hadamard matrix otherwise.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        rows = 2 ** np.arange(n_languages)
        columns = np.arange(1, 2 ** max(n_languages - 1, 0))
    else:
        rows = np.arange(n_languages)
        columns = np.arange(1, 2 ** (n_languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, 1, -1).astype(
        np.float32
    )


def _extract_ngram_features(text: str) -> NgramFeatures:
    """Return character n-gram hash buckets and the square roots of their relative frequencies."""
    padded = f" {text.lower()} "
    buckets, counts = np.unique(_hash_ngrams(padded, 0), return_counts=True)
    if len(padded) > _NGRAMS_PER_BATCH:
        totals = np.bincount(buckets, counts, 2**_BUCKET_BITS)
        for start in range(_NGRAMS_PER_BATCH, len(padded), _NGRAMS_PER_BATCH):
            totals += np.bincount(_hash_ngrams(padded, start), minlength=len(totals))
        buckets = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return buckets.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hash_ngrams(text: str, start: int) -> np.ndarray:
    """Return the hash bucket of each n-gram that begins in the chunk at offset ``start``."""
    chunk = text[start : start + _NGRAMS_PER_BATCH + _MAX_NGRAM_SIZE]
    codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    hashes = np.ones(len(codes) + 1, np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ codes[offset:]) * np.uint32(
            _HASH_MULTIPLIER
        )
        buckets.append(hashes[:_NGRAMS_PER_BATCH] >> (32 - _BUCKET_BITS))
    return np.concatenate(buckets)


def _compute_margins(features: NgramFeatures, weights: np.ndarray) -> np.ndarray:
    buckets, values = features
    return values @ weights.take(buckets, axis=0)


def _collect_training_features(
    sample: DataFrame, languages: Sequence[str]
) -> tuple[list[NgramFeatures], np.ndarray]:
    """Collect each sampled text's n-gram features and language index, ordered by random key."""
    features_udf = make_arrow_udf(
        lambda text: tuple(
            array.tobytes()
            for array in _extract_ngram_features(text.decode(errors="replace"))
        ),
        "buckets binary, values binary",
    )
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, "draw"
    )
    features_df = repartitioned.select(
        "draw", "lang", features_udf(utf8("text")).alias("grams")
    )
    rows = sorted(
        features_df.toArrow().to_pylist(), key=lambda row: (row["draw"], row["lang"])
    )
    examples = [
        (
            np.frombuffer(ngrams["buckets"], np.uint16),
            np.frombuffer(ngrams["values"], np.float32),
        )
        for ngrams in (row["grams"] for row in rows)
    ]
    return examples, np.array([languages.index(row["lang"]) for row in rows], np.intp)


def _fit_bit_classifiers(
    examples: list[NgramFeatures], labels: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train one logistic classifier per bit with AdaGrad, updating all of them in each pass.

    Reliability is each classifier's per-language accuracy in the first epoch, measured before it
    trains on each example (progressive validation) and normalised to sum to 1 per language.
    """
    weights = np.zeros((2**_BUCKET_BITS, codewords.shape[1]), np.float32)
    sq_grad_sums = np.full(len(weights), 1e-6, np.float32)
    correct_counts = np.ones_like(codewords)
    for epoch in range(_EPOCHS if codewords.size else 0):
        for (buckets, values), label in zip(examples, labels):
            active_weights = weights.take(buckets, axis=0)
            signed_margins = codewords[label] * (values @ active_weights)
            if not epoch:
                correct_counts[label] += signed_margins > 0
            errors = codewords[label] * sigmoid(-signed_margins)
            sq_grad_sums[buckets] = active_sums = sq_grad_sums.take(
                buckets
            ) + values**2 * np.mean(errors**2)
            weights[buckets] = active_weights + np.outer(
                _LEARNING_RATE * values / np.sqrt(active_sums), errors
            )
    return weights, correct_counts / np.maximum(
        correct_counts.sum(axis=1, keepdims=True), 1
    )
