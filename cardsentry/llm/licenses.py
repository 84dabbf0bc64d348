"""Scan documents for license notices with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams predicts each paragraph's license
family, or "unknown". It is trained on augmented license templates and ordinary corpus paragraphs.
Held-out examples then calibrate its confidence and the bias of the "unknown" class. A prediction
is confirmed if the paragraph contains most of one of the family's templates.

A notice may name several licenses. Additional families that score above "unknown" are reported
only on a full template match, since related licenses share most of their wording.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
)

from cardsentry.llm import license_texts as texts
from cardsentry.llm.batches import iter_text_slices
from cardsentry.llm.columns import null_to_empty
from cardsentry.llm.frames import bounded_sample
from cardsentry.llm.license_texts import LICENSE_FAMILIES, SPDX_TAG, LicenseFamily
from cardsentry.llm.linear import SparseMatrix, calibrate, fit_softmax, log_softmax
from cardsentry.storage.scratch import materialize_with_count

UNKNOWN = "unknown"

# A paragraph ends at a blank line or at any line break that is not mid-sentence.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<![\p{L}\p{N},;:\-][ \t]?\r?\n))"

MIN_SIMILARITY = 0.8
EXAMPLES_PER_FAMILY = 240
MAX_EXAMPLE_CHARS = 4_000
L2_PENALTY = 0.1

_PUNCTUATION_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class Vocabulary:
    """Word unigram and bigram vocabulary of a corpus, ignoring case and ASCII punctuation."""

    def __init__(self, known: Sequence[str]):
        self._words = pc.unique(_words(pa.array(known))[1])
        self._ngrams = np.unique(self._ngram_codes(pa.array(known))[1])

    def features(self, paragraphs: pa.Array) -> SparseMatrix:
        """Return a binary matrix with one row per paragraph and one column per known n-gram."""
        row_indices, codes = self._ngram_codes(paragraphs)
        columns = np.searchsorted(self._ngrams, codes)
        is_known = self._ngrams.take(columns, mode="clip") == codes
        n_features = len(self._ngrams)
        flat_indices = np.sort((row_indices * n_features + columns)[is_known])
        rows, columns = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_features
        )
        return SparseMatrix(
            rows, columns, np.ones(len(rows)), (len(paragraphs), n_features)
        )

    def _ngram_codes(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_indices, words = _words(paragraphs)
        ids = pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        unigrams = np.flatnonzero(ids >= 0)
        bigrams = unigrams[:-1][
            (np.diff(unigrams) == 1) & (np.diff(row_indices[unigrams]) == 0)
        ]
        bigram_codes = (ids[bigrams] + 1) * len(self._words) + ids[bigrams + 1]
        return row_indices[np.r_[unigrams, bigrams]], np.r_[ids[unigrams], bigram_codes]


class TemplateMatcher:
    """Scores paragraphs against each family's templates by n-gram containment."""

    def __init__(self, families: Sequence[LicenseFamily], vocabulary: Vocabulary):
        templates = [family.templates() for family in families]
        features = vocabulary.features(
            pa.array([text for group in templates for text in group])
        )
        self._shares = np.zeros(features.shape)
        self._shares[features.rows, features.columns] = (
            1 / np.bincount(features.rows)[features.rows]
        )
        self._family_of = np.repeat(np.arange(len(families)), list(map(len, templates)))

    def similarity(
        self, features: SparseMatrix, row: int, family: int | None = None
    ) -> float:
        """Return the largest fraction of any template's n-grams that the row contains.

        If ``family`` is given, only its templates are considered.
        """
        start, end = np.searchsorted(features.rows, [row, row + 1])
        scores = self._shares[:, features.columns[start:end]].sum(axis=1).round(9)
        return (
            scores.max() if family is None else scores[self._family_of == family].max()
        )


@dataclass(frozen=True)
class LicenseModel:
    """Paragraph classifier whose classes are ``families``, in precedence order, then "unknown"."""

    families: tuple[LicenseFamily, ...]
    vocabulary: Vocabulary
    templates: TemplateMatcher
    weights: np.ndarray
    biases: np.ndarray

    def classify(self, paragraph: Column) -> Column:
        """Return an array of ``(family, confidence, similarity)`` structs, most likely first.

        Each additional family's confidence is renormalized over the classes not listed before it.
        """

        @arrow_udf("array<struct<family string, confidence double, similarity double>>")
        def classify_batch(paragraphs: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._classify(part) for part in iter_text_slices(paragraphs)]
            )

        # Treat each operand of an SPDX expression as a separate identifier.
        expanded = regexp_replace(paragraph, " (OR|AND) ", f" {SPDX_TAG} ")
        return classify_batch(
            when(paragraph.contains(SPDX_TAG), expanded).otherwise(paragraph)
        )

    def _classify(self, paragraphs: pa.Array) -> pa.ListArray:
        features = self.vocabulary.features(paragraphs)
        unknown = len(self.families)
        log_probs = log_softmax(features @ self.weights + self.biases)
        is_notice = log_probs.argmax(axis=1) != unknown
        unknown_rows = np.flatnonzero(~is_notice)
        results = [
            np.broadcast_arrays(
                unknown_rows, unknown, np.exp(log_probs[unknown_rows, unknown]), 0.0
            )
        ]
        for row in np.flatnonzero(is_notice):
            results += self._named_families(features, row, log_probs[row])
        rows, classes, *scores = map(np.hstack, zip(*results))
        names = pa.array([*(family.name for family in self.families), UNKNOWN]).take(
            classes
        )
        predictions = pa.StructArray.from_arrays(
            [names, *scores], ["family", "confidence", "similarity"]
        )
        offsets = np.r_[0, np.bincount(rows).cumsum()]
        return pa.ListArray.from_arrays(
            offsets, predictions.take(rows.argsort(kind="stable"))
        )

    def _named_families(
        self, features: SparseMatrix, row: int, log_probs: np.ndarray
    ) -> Iterator[tuple[int, int, float, float]]:
        """Yield ``(row, family, confidence, similarity)`` for each family detected in a notice."""
        ranking = np.argsort(-log_probs, kind="stable")
        remaining = np.ones(len(log_probs), bool)
        for family in takewhile(lambda family: family < len(self.families), ranking):
            similarity = self.templates.similarity(features, row, family)
            if remaining.all() or (
                similarity == 1 and not self.families[family].is_preamble
            ):
                confidence = np.exp(
                    log_probs[family] - np.logaddexp.reduce(log_probs[remaining])
                )
                remaining[family] = False
                yield row, family, confidence, similarity


def train(
    docs: DataFrame,
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
    max_paragraphs: int = 3_000,
) -> LicenseModel:
    """Train the classifier, sampling up to ``max_paragraphs`` "unknown" examples from ``docs``.

    Sampled paragraphs that resemble a template are excluded. ``docs`` may be empty.
    """
    templates = [text for family in families for text in family.templates()]
    phrases = (
        *texts.NOTICE_TEMPLATES,
        *texts.COPYRIGHT_LINES,
        *texts.UNKNOWN_TITLES,
        *texts.HARD_NEGATIVES,
    )
    vocabulary = Vocabulary([*templates, *phrases])
    matcher = TemplateMatcher(families, vocabulary)

    sample = _sample_paragraphs(docs, max_paragraphs)
    sample_features = vocabulary.features(pa.array(sample, pa.string()))
    prose = [
        text
        for row, text in enumerate(sample)
        if matcher.similarity(sample_features, row) < 0.6
    ]

    def build_dataset(
        negatives: Sequence[str], n_per_family: int
    ) -> tuple[SparseMatrix, np.ndarray]:
        labels, paragraphs = zip(*_generate_examples(families, negatives, n_per_family))
        return (
            vocabulary.features(pa.array(paragraphs)),
            np.eye(len(families) + 1)[list(labels)],
        )

    n_holdout = len(prose) // 4
    weights, biases = fit_softmax(
        *build_dataset(prose[n_holdout:], EXAMPLES_PER_FAMILY), L2_PENALTY
    )
    features, targets = build_dataset(prose[:n_holdout], EXAMPLES_PER_FAMILY // 3)
    scale, shifts = calibrate(features @ weights + biases, targets)
    return LicenseModel(
        tuple(families), vocabulary, matcher, scale * weights, scale * biases + shifts
    )


def find_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs classified as license notices, without a shuffle.

    The output has ``doc_id``, zero-based ``paragraph_no``, ``paragraph``, ``family``,
    ``confidence``, ``similarity`` and ``confirmed``, with one row per paragraph and detected family.
    """
    return _classify_paragraphs(docs, model).filter(col("family") != UNKNOWN)


def scan_documents(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate paragraph predictions into one row per ``doc_id``.

    ``licenses`` lists the confirmed families in precedence order. ``license`` is the first of
    them, with the ``confidence`` and ``similarity`` of its highest-confidence notice. If none is
    confirmed, as for null or empty text, it is "unknown" with null scores. ``n_notices`` and
    ``n_unconfirmed`` count the confirmed and unconfirmed rows of ``find_notices``. Rows of ``docs``
    with the same id, including null, are treated as one document.
    """
    confirmed = col("confirmed")
    is_notice = col("family") != UNKNOWN
    ranked_families = lit([family.name for family in model.families])
    rank = array_position(ranked_families, col("family"))
    notice = struct((-rank).alias("strictness"), "confidence", "similarity", "family")
    summaries = (
        _classify_paragraphs(docs, model)
        .filter(is_notice | (col("paragraph_no") == 0))
        .groupBy("doc_id")
        .agg(
            F.max(when(confirmed, notice)).alias("ruling"),
            collect_set(when(confirmed, col("family"))).alias("found"),
            count_if(confirmed).alias("n_notices"),
            count_if(is_notice & ~confirmed).alias("n_unconfirmed"),
        )
    )
    return summaries.select(
        "doc_id",
        coalesce("ruling.family", lit(UNKNOWN)).alias("license"),
        array_intersect(ranked_families, "found").alias("licenses"),
        "ruling.confidence",
        "ruling.similarity",
        "n_notices",
        "n_unconfirmed",
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = split(null_to_empty("text"), PARAGRAPH_BREAK_PATTERN)
    return docs.select(
        "doc_id", posexplode(paragraphs).alias("paragraph_no", "paragraph")
    )


def _classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    classified = _split_paragraphs(docs).select(
        "*", inline(model.classify(col("paragraph")))
    )
    return classified.withColumn("confirmed", col("similarity") >= MIN_SIMILARITY)


def _sample_paragraphs(docs: DataFrame, limit: int) -> list[str]:
    sampled_ids = bounded_sample(docs.select("doc_id"), ["doc_id"], limit, docs.count())
    paragraphs = _split_paragraphs(
        docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    )
    candidates = paragraphs.select("paragraph").filter(
        length("paragraph") <= MAX_EXAMPLE_CHARS
    )
    candidates, total = materialize_with_count(candidates.distinct())
    return [
        text
        for (text,) in bounded_sample(candidates, ["paragraph"], limit, total).collect()
    ]


def _generate_examples(
    families: Sequence[LicenseFamily], negatives: Sequence[str], n_per_family: int
) -> Iterator[tuple[int, str]]:
    """Yield ``(label, paragraph)`` pairs, augmenting templates with word dropout and prose."""
    rng, negatives = random.Random(n_per_family), [*negatives, *texts.HARD_NEGATIVES]
    unknown = LicenseFamily(
        UNKNOWN, titles=texts.UNKNOWN_TITLES, clauses=texts.HARD_NEGATIVES
    )

    def drop_words(text: str) -> str:
        words = text.split()
        dropout_rate = rng.choice((0, 0.1)) if len(words) > 6 else 0
        return " ".join(
            word for word in words if "{" in word or rng.random() >= dropout_rate
        )

    for label, family in enumerate([*families, unknown]):
        for _ in range(n_per_family):
            template = rng.choice(family.templates())
            sentence = (
                rng.choice(texts.NOTICE_TEMPLATES)
                if template in family.titles
                else template
            )
            parts = [drop_words(sentence).replace("{}", template)]
            if family is not unknown and rng.random() < 0.25:
                parts.insert(0, rng.choice(texts.COPYRIGHT_LINES))
            if rng.random() < 0.4:
                parts.insert(rng.choice((0, len(parts))), rng.choice(negatives))
            yield label, " ".join(parts)
    yield from (
        (len(families), text) for text in ["", texts.COPYRIGHT_LINES[0], *negatives]
    )


def _words(paragraphs: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize paragraphs into parallel arrays of paragraph indices and lowercase words."""
    normalized = pc.replace_substring(pc.utf8_lower(paragraphs), "licence", "license")
    validity, offsets, data = normalized.buffers()
    clean_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACES))
    cleaned = pa.Array.from_buffers(
        normalized.type, len(normalized), [validity, offsets, clean_data]
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    is_word = pc.not_equal(tokens.flatten(), "")
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)
