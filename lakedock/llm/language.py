"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, tasks split each full text into
fixed-length windows, classify them in batches, and average the window probabilities weighted by letter count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from lakedock.llm import byte_network
from lakedock.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from lakedock.llm.words import chunk_ranges, flatten_bytes, concat_ranges
from lakedock.session import Scratch, materialize

# Language tag for text whose language cannot be determined.
UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"

# Inference batch size. Bounds the intermediate arrays regardless of text length or number of languages.
_WINDOWS_AT_ONCE = 1024

# Each window is weighted by its number of bytes that can be part of a letter.
_IS_LETTER_BYTE = np.array(
    [chr(symbol).isalpha() or 0x80 <= symbol < PADDING for symbol in range(PADDING)]
    + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and its ``languages``. Without training data they are ``None`` and empty, respectively."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its ``score`` in [0, 1], or ``und`` and 0 if ``text`` has no letters."""

        def classify(texts: pa.Array) -> pa.Array:
            class_ids = np.zeros(len(texts), np.int64)
            scores = np.zeros(len(texts))
            for offset, length in (
                chunk_ranges(texts) if self.network is not None else ()
            ):
                probs = self._shares(texts.slice(offset, length))
                chunk = slice(offset, offset + length)
                class_ids[chunk], scores[chunk] = probs.argmax(axis=1) + 1, probs.max(
                    axis=1
                )
            languages = pa.array([UNDETERMINED, *self.languages]).take(
                np.where(scores > 0, class_ids, 0)
            )
            return pa.StructArray.from_arrays(
                [languages, np.minimum(scores, 1)], ["lang_pred", "score"]
            )

        # Nondeterministic so the optimizer does not duplicate this expensive UDF or push it below a repartition.
        classify_udf = arrow_udf(
            classify, "struct<lang_pred:string,score:double>"
        ).asNondeterministic()
        return classify_udf(when(text.rlike(_LETTER_PATTERN), text))

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return the per-language probabilities of each text, or zeros for a null text."""
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        window_size = self.network.design.window
        n_windows = -(-np.diff(offsets) // window_size)
        text_idx = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_idx] + window_size * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        ends = offsets[text_idx + 1]

        weighted_sums = np.zeros((len(texts), len(self.languages)))
        n_letters = np.zeros(len(texts))
        for i in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(i, i + _WINDOWS_AT_ONCE)
            base = starts[i]
            width = self.network.input_width
            batch_bytes = data[base : starts[batch][-1] + width]
            windows = byte_network.extract_windows(
                batch_bytes, starts[batch] - base, ends[batch] - base, width
            )
            weights = np.count_nonzero(
                _IS_LETTER_BYTE.take(windows[:, :window_size]), axis=1
            )
            np.add.at(
                weighted_sums,
                text_idx[batch],
                self.network.probabilities(windows) * weights[:, None],
            )
            np.add.at(n_letters, text_idx[batch], weights)
        return weighted_sums / np.maximum(n_letters, 1)[:, None]


def _per_language_quota(counts: DataFrame, sample_size: int) -> float:
    """Return the row quota per language, redistributing the unused quota of smaller languages to the others."""
    size_histogram = sorted(
        counts.groupBy(least("count", lit(sample_size))).count().collect()
    )
    budget = sample_size
    n_languages = sum(frequency for _, frequency in size_histogram)
    for size, frequency in size_histogram:
        if size * n_languages >= budget:
            return budget / n_languages
        budget = budget - size * frequency
        n_languages = n_languages - frequency
    return sample_size


def _sample_excerpts(
    labelled: DataFrame, sample_size: int, length: int, seed: int
) -> list[tuple[str, str]]:
    """Sample up to ``sample_size`` distinct (language, excerpt) pairs, balanced across languages where possible."""
    with Scratch(labelled.sparkSession):
        counts = materialize(labelled.groupBy("lang").count(), "languages")
        # Ranks are uniform between 0 and the language's row count, so any cutoff samples the languages evenly.
        rank = (
            shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
            / 2.0**63
            * col("count")
        )
        start = pmod(
            xxhash64(lit(seed), "text"), greatest(F.length("text") - length, lit(0)) + 1
        )
        sample = (
            labelled.join(counts, "lang")
            .withColumn("rank", rank)
            .filter(col("rank") < max(_per_language_quota(counts, sample_size), 10))
            .groupBy(
                "lang",
                substr("text", start.cast("int") + 1, lit(length)).alias("excerpt"),
            )
            .agg(F.min("rank").alias("rank"))
            .orderBy("rank", "lang", "excerpt")
            .limit(sample_size)
        )
        return [(row.lang, row.excerpt) for row in sample.collect()]


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 4000,
    design: NetworkConfig = NetworkConfig(),
    seed: int = 0,
    excerpt_length: int = 1024,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``, for any number of languages.

    The training set is capped at ``sample_size`` excerpts of up to ``excerpt_length`` characters, each taken from a
    random offset in its text. ``doc_id`` is used only for sampling. The sample and the model are independent of row
    order and partitioning. Rows with a null language or no letters are ignored, and excerpts are deduplicated. If no
    rows remain, the model always predicts ``und``.
    """
    valid_df = labelled.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    excerpts = _sample_excerpts(valid_df, sample_size, excerpt_length, seed)
    if not excerpts:
        return LanguageModel((), None)
    languages = tuple(sorted({lang for lang, _ in excerpts}))
    texts = (
        pc.utf8_lower(pa.array([text for _, text in excerpts]))
        .cast(pa.binary())
        .to_pylist()
    )
    labels = [languages.index(lang) for lang, _ in excerpts]
    return LanguageModel(
        languages, byte_network.train(texts, labels, len(languages), design, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, predicted from its full ``text``.

    Text that is null or has no letters gets ``und`` with score 0. Ties are broken alphabetically by language, and
    duplicate rows get identical results.
    Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", model.predict(col("text")).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose text scores at least ``min_score`` for one of the model's languages.

    Rows whose text is null or has no letters are always dropped. An untrained model keeps all other rows.
    """
    if model.network is None:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    score = model.predict(col("text"))["score"]
    return docs.filter(score >= max(min_score, np.finfo(float).tiny))
