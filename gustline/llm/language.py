"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is encoded as a random bipolar (+1/-1) vector. An n-gram is the element-wise product of
its letter vectors, each rotated by its position; a text is the sum of its n-grams; and a language
prototype is the sum of its texts. The predicted language is the one whose prototype has the highest
cosine similarity. Signs are stored as bits, so multiplication is an XOR. Each task shuffles only one
vector per language, regardless of how skewed the corpus is.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import iter_chunk_slices, splitmix64_finalize
from gustline.llm.frames import unique_column_name, expand_struct
from gustline.llm.text import to_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_NGRAM_LENGTH = 3
_CODE_BITS = 21
_SPACE = ord(" ")
_CHUNK_BYTES = 2**20
_CHUNK_NGRAMS = 256


class _LetterTranslationTable(dict):
    """A `str.translate` table that maps everything except letters and marks to a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
        return self[code]


def _extract_trigrams(
    text: bytes, translation_table: _LetterTranslationTable
) -> np.ndarray:
    """Return the trigrams of letters and word breaks, each as three code points in one uint64."""
    normalized = " ".join(
        text.decode(errors="replace").lower().translate(translation_table).split()
    )
    if not any(map(str.isalpha, normalized)):
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    return codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:]


@dataclass(frozen=True)
class Encoder:
    """Hypervector encoder. Vectors are hashed from code points, so no fixed alphabet is needed."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or self.dimensions < 64 * _NGRAM_LENGTH:
            raise ValueError(
                f"dimensions must be a multiple of 64 and at least {64 * _NGRAM_LENGTH}"
            )

    def letters(self, codes: np.ndarray) -> np.ndarray:
        """Return each code point's vector as sign bits packed into 64-bit words."""
        keys = splitmix64_finalize(codes + np.uint64((self.seed + 1) << _CODE_BITS))
        return splitmix64_finalize(
            keys[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors, rotating each letter by one 64-bit word per following letter."""
        unique_trigrams, counts = np.unique(trigrams, return_counts=True)
        shifts = _CODE_BITS * np.arange(_NGRAM_LENGTH, dtype=np.uint64)[:, None]
        codes = unique_trigrams >> shifts & (2**_CODE_BITS - 1)
        alphabet = np.unique(codes)
        letter_vectors = self.letters(alphabet)
        rotated = [
            np.roll(letter_vectors, position, axis=1)
            for position in range(_NGRAM_LENGTH)
        ]
        last, middle, first = np.searchsorted(alphabet, codes)

        counts = counts.astype(
            np.promote_types(np.min_scalar_type(len(trigrams)), np.uint16)
        )
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(unique_trigrams), _CHUNK_NGRAMS):
            chunk = slice(start, start + _CHUNK_NGRAMS)
            products = (
                rotated[2][first[chunk]]
                ^ rotated[1][middle[chunk]]
                ^ rotated[0][last[chunk]]
            )
            bits = np.unpackbits(products.view(np.uint8), axis=1)
            negative_counts += np.einsum("i,ij->j", counts[chunk], bits)
        return len(trigrams) - 2 * negative_counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one row of `prototypes` per entry in the sorted `languages`."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, encoder: Encoder = Encoder()) -> "LanguageProfiles":
        """Fit one prototype per `lang`, ignoring rows with a null `lang` or no letters."""

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = defaultdict(int)
            translation_table = _LetterTranslationTable()
            for batch in batches:
                for chunk in iter_chunk_slices(
                    pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
                ):
                    by_language = defaultdict(list)
                    for row in batch[chunk].to_pylist():
                        by_language[row["lang"]].append(
                            _extract_trigrams(row["text"], translation_table)
                        )
                    for language, trigrams in by_language.items():
                        partial_sums[language] += encoder.bundle(
                            np.concatenate(trigrams)
                        )
            for language, vector in partial_sums.items():
                if vector.any():
                    yield pa.record_batch({"lang": [language], "vector": [vector]})

        labelled = docs.select(
            F.col("lang").cast("string"), to_utf8("text").alias("text")
        )
        sums = (
            labelled.filter("lang IS NOT NULL")
            .mapInArrow(encode_partition, "lang string, vector array<bigint>")
            .select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
            .groupBy("lang")
            .agg(
                F.array_sort(F.collect_list(F.struct("pos", "value")))["value"].alias(
                    "vector"
                )
            )
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if len(sums) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        prototypes = (
            pc.list_flatten(sums["vector"]).to_numpy().reshape(-1, encoder.dimensions)
        )
        return cls(encoder, tuple(sums["lang"].to_pylist()), prototypes)

    @property
    def chance_score(self) -> float:
        """Noise threshold: three standard deviations of the cosine similarity of random vectors."""
        return 3 / self.encoder.dimensions**0.5

    def _nearest(self):
        unit_prototypes = self.prototypes / np.linalg.norm(
            self.prototypes, axis=1, keepdims=True
        )

        def predict(
            text: bytes, translation_table: _LetterTranslationTable
        ) -> tuple[str, float]:
            vector = self.encoder.bundle(_extract_trigrams(text, translation_table))
            if not (self.languages and vector.any()):
                return UNDETERMINED, 0.0
            similarities = unit_prototypes @ (vector / np.linalg.norm(vector))
            return self.languages[similarities.argmax()], min(
                max(similarities.max(), 0.0), 1.0
            )

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            translation_table = _LetterTranslationTable()
            predictions = [predict(text.as_py(), translation_table) for text in texts]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return identify(to_utf8("text"))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its cosine similarity `score`, using only each row's text.

        A text that is null or has no letters gets `und` and a score of 0, as does every text if no
        languages were fitted. Ties go to the first language in sort order.
        """
        return expand_struct(docs, self._nearest())

    def keep_known(
        self, docs: DataFrame, min_score: float | None = None, min_chars: int = 50
    ) -> DataFrame:
        """Drop texts that have no letters or score at most `min_score` (default: `chance_score`).

        The score filter is skipped for texts shorter than `min_chars`, whose scores are unreliable,
        and for all texts if no languages were fitted. The remaining rows are unchanged.
        """
        with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
        score_col = unique_column_name(docs, "_score")
        if not self.languages:
            return with_letters
        scored = expand_struct(
            with_letters, F.struct(self._nearest()["score"].alias(score_col))
        )
        threshold = self.chance_score if min_score is None else min_score
        return scored.filter(
            (F.col(score_col) > threshold) | (F.length("text") < min_chars)
        ).drop(score_col)
