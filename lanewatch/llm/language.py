"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): the mean
of a text's subword embeddings feeds a linear softmax classifier, and both are trained by stochastic
gradient descent. Subwords are byte n-grams (n = 2 to 5) of a word padded with a space on each side.

A holdout split of the training sample is used to fit the rejection threshold and a length-dependent
temperature, which gives short texts lower confidence than long ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.sql import literal
from lanewatch.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_sizes,
    list_sums,
    to_binary_column,
    from_binary_column,
)
from lanewatch.llm.rows import unique_column_name
from lanewatch.llm.tasks import Columns, apply_text_udf, map_texts
from lanewatch.llm.text import (
    PREFIX_BYTE_MASKS,
    NOT_ALPHABETIC,
    SPACE,
    Words,
    sliding_uint64_view,
)
from lanewatch.operators.frames import aggregate, derive, project

UNDETERMINED = "und"

SUBWORD_SIZES = (2, 3, 4, 5)
BUCKET_BITS = 17
N_DIMS = 16
MAX_LANGUAGES = 1000

_HAS_LETTER = r"coalesce(text RLIKE '\\p{L}', false)"
_EXAMPLE_LENGTHS = (4, 8, 16, 32, 64, 128)
_BATCH_SIZE = 16
_MIN_STEPS = 1500
_LEARNING_RATE = 1.0
_HOLDOUT_INTERVAL = 8
_BYTES_PER_CHUNK = 1 << 15

# Embeddings are quantized to multiples of this step so that their sums do not depend on batching.
_QUANTIZATION_STEP = 2.0**-16


def _subword_positions(words: Words, start: int, end: int) -> np.ndarray:
    """Return the subword start offsets in a byte range: within a word or at its leading space."""
    in_word = words.data[start : end + 1] != SPACE
    return start + np.flatnonzero(in_word[:-1] | in_word[1:])


def _position_bounds(words: Words) -> np.ndarray:
    return bounds_from_sizes(list_sums(words.lengths + 1, words.bounds, np.int64))


def _hash_subwords(data: np.ndarray, positions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets for each subword size, truncating subwords after the trailing space."""
    windows = sliding_uint64_view(data)[positions]
    subwords = windows & PREFIX_BYTE_MASKS[1]
    in_word = np.ones(positions.shape, bool)
    for size in range(2, max(SUBWORD_SIZES) + 1):
        np.bitwise_and(windows, PREFIX_BYTE_MASKS[size], out=subwords, where=in_word)
        in_word &= data[positions + size - 1] != SPACE
        if size in SUBWORD_SIZES:
            yield ((subwords * GOLDEN_GAMMA) >> (64 - BUCKET_BITS)).view(np.int64)


def _mean_vectors(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dequantized mean embedding and the number of subword positions for each text."""
    words = Words.of(texts, NOT_ALPHABETIC)
    bounds, n_processed = _position_bounds(words), 0
    sums = np.zeros((len(texts), embeddings.shape[1]), np.int64)
    for start in range(0, len(words.data), _BYTES_PER_CHUNK):
        positions = _subword_positions(words, start, start + _BYTES_PER_CHUNK)
        vectors = sum(
            embeddings.take(buckets, axis=0)
            for buckets in _hash_subwords(words.data, positions)
        )
        sums += list_sums(
            vectors, np.clip(bounds - n_processed, 0, len(positions)), np.int64
        )
        n_processed += len(positions)
    n_positions = np.diff(bounds)
    return (
        sums
        * _QUANTIZATION_STEP
        / np.maximum(n_positions * len(SUBWORD_SIZES), 1)[:, None],
        n_positions,
    )


def _prepare_examples(docs: pa.RecordBatch) -> Columns:
    """Normalize each full text to space-prefixed words so that every byte starts a subword."""
    words = Words.of(docs["text"], NOT_ALPHABETIC)
    data = words.data[_subword_positions(words, 0, len(words.data))]
    normalized_texts = to_binary_column(data, _position_bounds(words))
    return {"lang": docs["lang"], "draw": docs["draw"], "words": normalized_texts}


@dataclass(frozen=True)
class _TrainingExamples:
    """Labelled texts, stored as byte ranges in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    def stretches(
        self, text_indices: np.ndarray, length: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return subword buckets for a random wraparound span of ``length`` positions per text."""
        sizes = self.sizes[text_indices, None]
        positions = (
            self.starts[text_indices, None]
            + (rng.integers(sizes) + np.arange(length)) % sizes
        )
        return np.hstack([*_hash_subwords(self.data, positions)])

    def whole(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct subword buckets of a full text and their relative frequencies."""
        counts = np.zeros(1 << BUCKET_BITS, np.uint32)
        end = self.starts[text_index] + self.sizes[text_index]
        for start in range(self.starts[text_index], end, _BYTES_PER_CHUNK):
            for buckets in _hash_subwords(
                self.data, np.arange(start, min(start + _BYTES_PER_CHUNK, end))
            ):
                np.add.at(counts, buckets, np.uint32(1))
        buckets = np.flatnonzero(counts > 0)
        return buckets, np.float32(
            counts[buckets] / (self.sizes[text_index] * len(SUBWORD_SIZES))
        )

    def means(self, embeddings: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
        """Return mean embeddings, lengths and labels for full texts and spans of each length."""
        rng = np.random.default_rng(seed)
        text_indices = np.arange(len(self.labels))
        means = [
            frequencies @ embeddings[buckets]
            for buckets, frequencies in map(self.whole, text_indices)
        ]
        means += [
            embeddings[self.stretches(text_indices, n, rng)].mean(1)
            for n in _EXAMPLE_LENGTHS
        ]
        lengths = np.append(self.sizes, np.repeat(_EXAMPLE_LENGTHS, len(text_indices)))
        return (
            np.vstack(means),
            lengths,
            np.tile(self.labels, len(_EXAMPLE_LENGTHS) + 1),
        )


def _stratified_sample(docs: DataFrame, max_documents: int, seed: int) -> pa.Table:
    """Sample a roughly equal quota of documents per language (all if fewer), in random order."""
    labelled_df = project(
        docs, "doc_id", text="string(text)", lang="string(lang)"
    ).where("lang IS NOT NULL")
    lang_counts = aggregate(labelled_df, ["lang"], n="count(*)")
    lang_counts = (
        lang_counts.orderBy(lang_counts.n.desc(), "lang").limit(MAX_LANGUAGES).toArrow()
    )
    quota = max_documents / max(len(lang_counts), 1)
    candidates_df = derive(
        labelled_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        ),
        draw=f"shiftrightunsigned(xxhash64({seed}, doc_id, text), 11) / pow(2, 53) * n",
    )
    sampled_df = candidates_df.where(f"draw < {literal(quota)} AND {_HAS_LETTER}")
    examples_df = map_texts(
        sampled_df, "lang string, draw double, words binary", _prepare_examples
    )
    return examples_df.orderBy("draw", "lang").limit(max_documents).toArrow()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train(
    examples: _TrainingExamples, n_languages: int, n_epochs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train with SGD and return the embeddings and output weights.

    Each full text is used once. Interleaved mini-batches of short spans provide word-level signal.
    """
    rng = np.random.default_rng(seed)
    labels = examples.labels
    embeddings = np.zeros((1 << BUCKET_BITS, N_DIMS), np.float32)
    output_weights = rng.normal(0, N_DIMS**-0.5, (N_DIMS, n_languages)).astype(
        np.float32
    )
    n_steps = max(n_epochs * len(labels) // _BATCH_SIZE, _MIN_STEPS)
    for step, text_indices in enumerate(
        np.array_split(rng.permutation(len(labels)), n_steps)
    ):
        lr = _LEARNING_RATE * (1 - step / n_steps)
        for text_index in text_indices:
            buckets, frequencies = examples.whole(text_index)
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            errors = -_softmax(hidden @ output_weights)
            errors[labels[text_index]] += 1
            embeddings[buckets] = vectors + np.outer(
                frequencies, output_weights @ errors * lr
            )
            output_weights += np.outer(hidden, errors) * (lr / _BATCH_SIZE)
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        buckets = examples.stretches(batch, _EXAMPLE_LENGTHS[step % 4], rng)
        hidden = embeddings.take(buckets, axis=0).mean(axis=1)
        errors = -_softmax(hidden @ output_weights)
        errors[np.arange(_BATCH_SIZE), labels[batch]] += 1
        updates = np.repeat(
            errors @ output_weights.T * (lr / buckets.shape[1]),
            buckets.shape[1],
            axis=0,
        )
        output_weights += hidden.T @ errors * (lr / _BATCH_SIZE)
        flat_indices = buckets.reshape(-1, 1) * N_DIMS + np.arange(N_DIMS)
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
    return embeddings, output_weights


@dataclass(frozen=True)
class Calibration:
    """Logits are scaled by ``scale * n / (n + half_length)`` for a text of n subword positions."""

    scale: float = 1.0
    half_length: float = 1.0
    min_confidence: float = 0.0

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> "Calibration":
        """Fit the temperature and rejection threshold on holdout logits and position counts."""
        if not len(labels):
            return cls()

        def log_loss(candidate: "Calibration") -> float:
            probs = candidate.probabilities(logits, lengths)[
                np.arange(len(labels)), labels
            ]
            return -np.log(probs + 1e-9).mean()

        scales = np.geomspace(0.25, 8, 11).tolist()
        half_lengths = (1, 2, 4, 8, 16, 32)
        best = min(
            (cls(scale, n) for scale in scales for n in half_lengths), key=log_loss
        )
        probs = best.probabilities(logits, lengths)
        confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
        n_correct = np.cumsum((probs.argmax(axis=1) == labels)[confidence_order])
        meets_precision = n_correct >= precision * np.arange(1, len(labels) + 1)
        threshold = probs.max(axis=1)[confidence_order][meets_precision].min(initial=1)
        return cls(best.scale, best.half_length, float(threshold))

    def probabilities(self, logits: np.ndarray, n_positions: np.ndarray) -> np.ndarray:
        inverse_temperature = (
            self.scale * n_positions / (n_positions + self.half_length)
        )
        return _softmax(logits * inverse_temperature[:, None])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Its embeddings (at most 8 MB) are broadcast to executors."""

    languages: tuple[str, ...]
    calibration: Calibration
    _embeddings: Broadcast
    _output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 16_000,
        n_epochs: int = 5,
        precision: float = 0.99,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train a model to predict ``lang`` from the full ``text`` of up to ``max_documents`` rows.

        The sample is balanced across the ``MAX_LANGUAGES`` most frequent languages. Rows with a
        null lang or no letters are ignored. The rejection threshold is the lowest confidence at
        which accepted predictions reach ``precision`` on the holdout set, evaluated on inputs
        ranging from a single word to the full text.
        """
        sample = _stratified_sample(docs, max_documents, seed)
        broadcast = docs.sparkSession.sparkContext.broadcast
        if not len(sample):
            return cls((), Calibration(), broadcast(None), np.zeros((0, 0)))
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, bounds = from_binary_column(
            sample["words"].cast(pa.large_binary()).combine_chunks(), "u1"
        )
        data = np.pad(data, (0, 8), constant_values=SPACE)
        is_holdout = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            is_holdout[np.flatnonzero(labels == label)[2::_HOLDOUT_INTERVAL]] = True

        train_set, holdout_set = (
            _TrainingExamples(
                data, bounds[:-1][mask], np.diff(bounds)[mask], labels[mask]
            )
            for mask in (~is_holdout, is_holdout)
        )
        embeddings, output_weights = _train(train_set, len(languages), n_epochs, seed)
        if len(languages) < N_DIMS:
            # Fold the output weights into the embeddings: same linear map, smaller subword lookups.
            embeddings = embeddings @ output_weights
            output_weights = np.eye(len(languages))
        means, lengths, holdout_labels = holdout_set.means(embeddings, seed)
        calibration = Calibration.fit(
            means @ output_weights, lengths, holdout_labels, precision
        )
        quantized_embeddings = np.rint(embeddings / _QUANTIZATION_STEP).astype(np.int32)
        return cls(
            tuple(languages),
            calibration,
            broadcast(quantized_embeddings),
            output_weights,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted ``language``, its calibrated ``confidence`` and ``is_reliable``.

        Existing columns with those names are overwritten. Predictions depend only on the text,
        which is never truncated, so identical texts get identical results. Ties are broken by
        language name. If the text is null or has no letters, or the model had no training data,
        the result is ``und`` with confidence 0 and is marked unreliable. No shuffle is required,
        and empty input produces empty output.
        """
        if not self.languages:
            return derive(
                docs,
                language=literal(UNDETERMINED),
                confidence="0D",
                is_reliable="false",
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            means, n_positions = _mean_vectors(texts, self._embeddings.value)
            logits = np.einsum("td,dl->tl", means, self._output)
            probs = self.calibration.probabilities(logits, n_positions)
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probs.max(axis=1)], ["best", "chance"]
            )

        prediction_col = unique_column_name(docs, "guess")
        threshold = literal(self.calibration.min_confidence)
        return derive(
            docs.withColumn(
                prediction_col,
                apply_text_udf("struct<best: string, chance: double>", predict_batch),
            ),
            language=f"IF({_HAS_LETTER}, {prediction_col}.best, {literal(UNDETERMINED)})",
            confidence=f"IF({_HAS_LETTER}, {prediction_col}.chance, 0)",
            is_reliable=f"{_HAS_LETTER} AND {prediction_col}.chance >= {threshold}",
        ).drop(prediction_col)
