"""Toxicity scoring with a bidirectional recurrent network over word and character embeddings.

Each token's input is its word embedding concatenated with its max-pooled character n-gram
embeddings, so out-of-vocabulary spellings still carry signal. A text is split into overlapping
windows and takes the maximum window score, so an insult is not diluted in a long text. Labels are
per document, and the training loss uses each document's highest-scoring window. The network is
trained on a bounded sample, and scoring takes a single scan.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import (
    iter_chunk_slices,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
)
from gustline.llm.frames import expand_struct
from gustline.llm.labelled import labelled_sample
from gustline.llm.recurrent import Adam, ForwardPass, Weights, init_weights
from gustline.llm.text import tokenize

_NGRAM_LENGTHS = (4, 6)
_MAX_TOKEN_CHARS = 40
_CHUNK_TOKENS = 2**18
_CHUNK_WINDOWS = 256
# Minimum document frequency for a word or n-gram to get its own embedding.
_MIN_DOCUMENTS = 3
_TOXICITY_PRIOR_SCALE = 6
# In training, a text with n times this many tokens has its highest-scoring window recomputed only
# every nth time it is sampled.
_TOKENS_PER_DRAW = 4096


@dataclass(frozen=True)
class Settings:
    window: int = 24
    stride: int = 18
    embedding: int = 8
    hidden: int = 12
    steps: int = 160
    batch: int = 32
    learning_rate: float = 0.02
    # Use a lower learning rate for the large embedding tables so they do not memorise documents.
    embedding_rate: float = 0.002
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("a stride beyond the window would leave tokens unread")


def _ngram_hashes(words: pa.Array, word_lengths: np.ndarray) -> np.ndarray:
    """Hash the character n-grams of each word after adding start and end markers."""
    max_length = max(_NGRAM_LENGTHS)
    marked_text = "".join(
        f"<{word or ' '}{'>' * (max_length - 1)}" for word in words.to_pylist()
    )
    code_points = np.frombuffer(marked_text.encode("utf-32-le"), np.uint32)
    starts = concat_ranges(
        lengths_to_offsets(word_lengths + max_length)[:-1], word_lengths
    )
    hashes = np.zeros(len(starts), np.uint64)
    hashes_by_length = []
    for length in range(1, max_length + 1):
        hashes = (hashes + code_points[starts + length - 1]) * 0x9E3779B97F4A7C15
        hashes_by_length += [hashes] * (length in _NGRAM_LENGTHS)
    return np.column_stack(hashes_by_length).ravel()


class _TokenWindows:
    """Sliding windows over dictionary-encoded token lists, padded with the empty string."""

    def __init__(self, token_lists: pa.Array, settings: Settings):
        tokens = token_lists.flatten()
        encoded = pa.concat_arrays(
            [tokens, pa.array([""], tokens.type)]
        ).dictionary_encode()
        self.words = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.lengths = pc.list_value_length(token_lists).to_numpy()

        last_starts = np.maximum(self.lengths - settings.window, 0)
        self._counts = -(-last_starts // settings.stride) + 1
        self._firsts = lengths_to_offsets(self._counts)
        starts = (
            concat_ranges(np.zeros_like(self._counts), self._counts) * settings.stride
        )
        self.starts = np.minimum(starts, last_starts.repeat(self._counts))
        offsets = lengths_to_offsets(self.lengths)
        self._origins = offsets[:-1].repeat(self._counts)
        self._ends = offsets[1:].repeat(self._counts)
        self._slots = np.arange(settings.window)[:, None]

        word_lengths = np.maximum(pc.utf8_length(self.words).to_numpy(), 1)
        slices = iter_chunk_slices(word_lengths, _CHUNK_TOKENS)
        ngrams = pa.chunked_array(
            [_ngram_hashes(self.words[s], word_lengths[s]) for s in slices]
        )
        ngrams = ngrams.dictionary_encode().combine_chunks()
        self._gram_numbers = ngrams.indices.to_numpy()
        self._spellings = lengths_to_offsets(word_lengths * len(_NGRAM_LENGTHS))
        self.hashes = {
            "words": hash_strings(self.words),
            "grams": ngrams.dictionary.to_numpy(),
        }

    def windows_of(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' concatenated window IDs and the window count per text."""
        return (
            concat_ranges(self._firsts[text_ids], self._counts[text_ids]),
            self._counts[text_ids],
        )

    def words_in(self, window_ids: np.ndarray) -> np.ndarray:
        """Return a matrix of word IDs with one column per window."""
        positions = self._origins[window_ids] + self.starts[window_ids] + self._slots
        return self.numbers[np.where(positions < self._ends[window_ids], positions, -1)]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated n-gram IDs and the n-gram count per word."""
        counts = self._spellings[word_ids + 1] - self._spellings[word_ids]
        return (
            self._gram_numbers[concat_ranges(self._spellings[word_ids], counts)],
            counts,
        )

    def frequencies(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the document frequency of each word and n-gram, per label."""
        word_counts, ngram_counts = (
            np.zeros((2, len(hashes)), int) for hashes in self.hashes.values()
        )
        for label, word_ids in zip(
            labels, np.split(self.numbers, np.cumsum(self.lengths))
        ):
            word_counts[int(label), word_ids] += 1
            ngram_counts[
                int(label), self.grams_of(pc.unique(word_ids).to_numpy())[0]
            ] += 1
        return {"words": word_counts, "grams": ngram_counts}


def _sum_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    return unique_rows, np.column_stack(
        [np.bincount(inverse, column) for column in gradients.T]
    )


class _ModelRunner:
    """Runs a model's forward and backward passes over a set of windowed texts."""

    def __init__(self, model: "ToxicityModel", texts: _TokenWindows):
        self._weights, self._texts = model.weights, texts
        self._rows = {
            name: pc.index_in(texts.hashes[name], pa.array(vocab))
            .fill_null(len(vocab))
            .to_numpy()
            for name, vocab in model.vocabularies.items()
        }

    def _vectors(self, word_ids: np.ndarray) -> np.ndarray:
        ngram_ids, counts = self._texts.grams_of(word_ids)
        ngram_vectors = self._weights["grams"].take(self._rows["grams"][ngram_ids], 0)
        pooled = np.maximum.reduceat(ngram_vectors, lengths_to_offsets(counts)[:-1])
        return np.hstack(
            [self._weights["words"].take(self._rows["words"][word_ids], 0), pooled]
        )

    def _logits(self, window_ids: np.ndarray) -> np.ndarray:
        word_ids = self._texts.words_in(window_ids)
        is_used = np.zeros(len(self._texts.words), bool)
        is_used[word_ids] = True
        vectors = self._vectors(np.flatnonzero(is_used))
        word_ids = (np.cumsum(is_used) - 1)[word_ids]
        chunks = np.array_split(word_ids, -(-len(window_ids) // _CHUNK_WINDOWS), axis=1)
        return np.concatenate(
            [ForwardPass(self._weights, vectors.take(c, 0).mT).logits for c in chunks]
        )

    def worst_windows(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and logit of each text's highest-scoring window (the first on ties)."""
        window_ids, counts = self._texts.windows_of(text_ids)
        chunks = np.array_split(
            window_ids, -(-len(window_ids) // (128 * _CHUNK_WINDOWS))
        )
        logits = np.concatenate([self._logits(chunk) for chunk in chunks])
        argmax = np.lexsort((-logits, np.arange(len(text_ids)).repeat(counts)))[
            lengths_to_offsets(counts)[:-1]
        ]
        return window_ids[argmax], logits[argmax]

    def gradients(self, window_ids: np.ndarray, labels: np.ndarray) -> dict[str, tuple]:
        """Return the gradient of the windows' mean log loss as (rows, values) per weight array."""
        word_ids = self._texts.words_in(window_ids)
        vectors = self._vectors(word_ids.ravel())
        forward = ForwardPass(
            self._weights, vectors.reshape(*word_ids.shape, -1).mT, for_training=True
        )
        weight_grads, input_grads = forward.gradients(
            (sigmoid(forward.logits) - labels) / len(labels)
        )
        word_grads, pooled_grads = np.hsplit(input_grads.mT.reshape(vectors.shape), 2)
        ngram_ids, counts = self._texts.grams_of(word_ids.ravel())
        rows = self._rows["grams"][ngram_ids]
        is_maximum = self._weights["grams"][rows] == np.hsplit(vectors, 2)[1].repeat(
            counts, axis=0
        )
        return {
            **{name: (..., gradient) for name, gradient in weight_grads.items()},
            "words": _sum_by_row(self._rows["words"][word_ids.ravel()], word_grads),
            "grams": _sum_by_row(
                rows, is_maximum * pooled_grads.repeat(counts, axis=0)
            ),
        }


def _toxicity_prior(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a prior per term: near 1 if frequent and only in toxic texts, 0 if uninformative."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    excess = counts[1] - counts[0] * base_rate / (1 - base_rate)
    return (np.maximum(excess, 0) / (counts.sum(axis=0) + _MIN_DOCUMENTS + 1)) ** 2


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with its settings, vocabularies and weights.

    Row i of the `words` or `grams` embedding table corresponds to hash i of its vocabulary. The
    last row is shared by all out-of-vocabulary terms.
    """

    settings: Settings
    vocabularies: dict[str, np.ndarray]
    weights: Weights

    @classmethod
    def _untrained(
        cls, texts: _TokenWindows, labels: np.ndarray, settings: Settings
    ) -> "ToxicityModel":
        """Initialise random weights, setting the first embedding dimension from `_toxicity_prior`.

        Without the prior, a long text's highest-scoring window would initially be unrelated to its
        label.
        """
        rng = np.random.default_rng(settings.seed)
        vocabularies = {}
        weights = init_weights(2 * settings.embedding, settings.hidden, rng)
        for name, counts in texts.frequencies(labels).items():
            in_vocab = counts.sum(axis=0) >= _MIN_DOCUMENTS
            vocabularies[name] = texts.hashes[name][in_vocab]
            weights[name] = rng.normal(
                0, 0.02, (in_vocab.sum() + 1, settings.embedding)
            )
            weights[name][:-1, 0] = _TOXICITY_PRIOR_SCALE * _toxicity_prior(
                counts[:, in_vocab], labels
            )
        weights = {name: value.astype(np.float32) for name, value in weights.items()}
        return cls(settings, vocabularies, weights)

    @classmethod
    def train(
        cls, token_lists: pa.Array, labels: np.ndarray, settings: Settings
    ) -> "ToxicityModel":
        """Train on in-memory token lists using class-balanced batches."""
        texts, labels = _TokenWindows(token_lists, settings), labels.astype(np.float32)
        model = cls._untrained(texts, labels, settings)
        runner = _ModelRunner(model, texts)
        optimizer = Adam(model.weights)
        rng = np.random.default_rng(settings.seed)
        class_rows = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        top_windows, token_budget = np.zeros((2, len(labels)), int)
        for step in range(1, settings.steps + 1 if class_rows else 0):
            batch = np.concatenate(
                [rng.choice(rows, settings.batch // 2) for rows in class_rows]
            )
            token_budget[batch] += _TOKENS_PER_DRAW
            if len(stale := np.unique(batch[token_budget[batch] >= 0])):
                top_windows[stale], token_budget[stale] = (
                    runner.worst_windows(stale)[0],
                    -texts.lengths[stale],
                )
            decay = 1 - (step - 1) / settings.steps
            for name, (rows, gradient) in runner.gradients(
                top_windows[batch], labels[batch]
            ).items():
                is_embedding = name in model.vocabularies
                learning_rate = (
                    settings.embedding_rate if is_embedding else settings.learning_rate
                )
                optimizer.update(name, gradient, learning_rate * decay, step, rows)
        return model

    def read(self, token_lists: pa.Array) -> pa.StructArray:
        """Score in-memory token lists, returning `score` and `worst_token` for each."""
        texts = _TokenWindows(token_lists, self.settings)
        window_ids, logits = _ModelRunner(self, texts).worst_windows(
            np.arange(len(token_lists))
        )
        results = [sigmoid(logits.astype(np.float64)), texts.starts[window_ids]]
        return pa.StructArray.from_arrays(results, ["score", "worst_token"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    max_rows: int = 5_000,
    max_bytes: int = 2**24,
) -> ToxicityModel:
    """Train a toxicity model from `labels` (`doc_id`, `label`), where 1 means toxic.

    `labelled_sample` selects at most `max_rows` documents and `max_bytes` of text per label. With
    no labelled documents, the model scores every text at about 0.5.
    """
    sample_df = labelled_sample(docs, labels, max_rows, max_bytes, settings.seed)
    table = (
        sample_df.withColumn("text", tokenize("text", _MAX_TOKEN_CHARS))
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel.train(
        table["text"].combine_chunks(), table["label"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `worst_token`, the token offset of the highest-scoring window.

    Both depend only on the row's text. Null text is scored like empty text, as one padded window.
    """

    @F.arrow_udf("score double, worst_token long")
    def score_batch(token_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(token_lists).to_numpy()
        return pa.concat_arrays(
            [
                model.read(token_lists[s])
                for s in iter_chunk_slices(lengths, _CHUNK_TOKENS)
            ]
        )

    return expand_struct(docs, score_batch(tokenize("text", _MAX_TOKEN_CHARS)))
