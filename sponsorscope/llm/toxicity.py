"""Score texts for toxicity with a string-kernel support vector machine (SVM).

A text's score is that of its most toxic word, so one insult counts regardless of text length. Labels
apply to sentences or whole documents rather than words, so the SVM is trained with multiple-instance
learning (Andrews et al., 2002): every word of a clean text is a negative, each toxic text is represented
by its highest-scoring words (the witnesses), and training alternates between witness selection and fitting.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.batches import chunk_by_weight
from sponsorscope.llm.columns import empty_if_null
from sponsorscope.llm.string_kernel import Expansion, fit_svm, nystrom_features
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.storage.scratch import materialize

_LETTER_RUN = re.compile(r"[^\W\d_]+")
_SPELLED_OUT = re.compile(r"\b\w \w(?: \w\b)+")
_MAX_TOKEN_LENGTH = 24
_TEXT_CHUNK_SIZE = 1 << 20
_WORD_CACHE_SIZE = 600_000
_CHAR_NGRAM_LENGTH = 5
# Log-likelihood ratio that an n-gram reaches by chance about once in three thousand.
_STRONG_EVIDENCE_THRESHOLD = 8
_NEAR_DUPLICATE_MIN_RARE_WORDS = 8
_MAX_CANDIDATES_PER_TEXT = 24
_NEGATIVES_PER_FIT = 1500


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample for each label is capped at ``max_texts`` texts and ``max_chars`` total characters."""

    max_texts: int = 4000
    max_chars: int = 12_000_000
    landmarks: int = 600
    decay: float = 0.5
    cost: float = 3.0
    refits: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel expansion that gives each word a margin, and a logistic curve that maps the maximum margin to a score."""

    margins: Expansion | None
    slope: float
    intercept: float

    def scores(
        self, texts: Sequence[str], margin_cache: dict[str, float]
    ) -> np.ndarray:
        """Score texts from 0 to 1. ``margin_cache`` is updated in place to reuse word margins across calls."""
        word_sets = [_words(text) for text in texts]
        uncached = list(set().union(*word_sets).difference(margin_cache))
        margin_cache.update(zip(uncached, self._word_margins(uncached).tolist()))
        max_margins = np.array(
            [
                max(map(margin_cache.__getitem__, words), default=-np.inf)
                for words in word_sets
            ]
        )
        has_words = np.isfinite(max_margins)
        return has_words * _logistic(
            self.slope * np.where(has_words, max_margins, 0) + self.intercept
        )

    def _word_margins(self, words: list[str]) -> np.ndarray:
        tokenized = [_tokenize_word(word) for word in words]
        tokens = list(chain.from_iterable(tokenized))
        margins = (
            self.margins.at(tokens)[:, 0]
            if self.margins
            else np.zeros(len(tokens), np.float32)
        )
        max_margins = np.full(len(words), -np.inf, np.float32)
        np.maximum.at(
            max_margins,
            np.repeat(
                np.arange(len(words)), [len(word_tokens) for word_tokens in tokenized]
            ),
            margins,
        )
        return max_margins


def sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_texts`` ids per label, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels is treated as toxic.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_texts)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the sentences or documents in ``text``, labeled 0 or 1 in ``toxic``.

    Training runs on the driver, on a sample bounded by ``config``. If no word separates the classes,
    for example when one is missing, the model predicts the proportion of toxic examples for every text.
    """
    materialized = materialize(
        examples.select(empty_if_null("text").alias("text"), "toxic")
    )
    intern_pool: dict[str, str] = {}
    clean_bags, toxic_bags = (
        [
            bag
            for text in _sample_texts(
                materialized.filter(F.col("toxic") == label), config
            )
            if (bag := _bag_of_tokens(text, intern_pool))
        ]
        for label in (0, 1)
    )
    return (
        _fit_bags(toxic_bags, clean_bags, config)
        if toxic_bags and clean_bags
        else _constant_model(len(toxic_bags), len(clean_bags))
    )


def with_toxicity(docs: DataFrame, output_col: str, model: ToxicityModel) -> DataFrame:
    """Add ``output_col`` with a score from 0 to 1 that depends only on ``text``. Nulls and texts without letters score 0."""
    configure_python_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache: dict[str, float] = {}
        for texts in batches:
            scores = []
            for chunk in chunk_by_weight(
                (text.as_py().decode(errors="replace") for text in texts),
                len,
                _TEXT_CHUNK_SIZE,
            ):
                if len(margin_cache) > _WORD_CACHE_SIZE:
                    margin_cache.clear()
                scores.extend(broadcast_model.value.scores(chunk, margin_cache))
            yield pa.array(scores, pa.float64())

    return docs.withColumn(
        output_col, toxicity_udf(empty_if_null("text").cast("binary"))
    )


def _words(text: str) -> set[str]:
    lowered = text.lower()
    return {*lowered.split(), *_SPELLED_OUT.findall(lowered)}


def _tokenize_word(word: str) -> list[str]:
    """Return a word's runs of letters plus their concatenation. Long tokens are split into overlapping chunks."""
    runs = [word] if word.isalpha() else _LETTER_RUN.findall(word)
    if len(runs) > 1:
        runs.append("".join(runs))
    if len(word) <= _MAX_TOKEN_LENGTH:
        return runs
    step = _MAX_TOKEN_LENGTH // 2
    return [
        run[start : start + _MAX_TOKEN_LENGTH]
        for run in runs
        for start in range(0, max(len(run) - step, 1), step)
    ]


def _bag_of_tokens(text: str, intern_pool: dict[str, str]) -> list[str]:
    return sorted(
        {
            intern_pool.setdefault(token, token)
            for word in _words(text)
            for token in _tokenize_word(word)
        }
    )


def _sample_texts(examples: DataFrame, config: TrainingConfig) -> list[str]:
    """Sample distinct texts in hash order, skipping any that exceed the remaining character budget."""
    hashed = examples.select(
        F.xxhash64("text").alias("key"), F.length("text").alias("chars"), "text"
    )
    remaining_chars = config.max_chars
    sampled_keys = []
    for key, num_chars in (
        hashed.select("key", "chars")
        .distinct()
        .orderBy("key")
        .limit(config.max_texts)
        .collect()
    ):
        if num_chars <= remaining_chars:
            remaining_chars -= num_chars
            sampled_keys.append(key)
    keys_df = examples.sparkSession.createDataFrame(
        pa.table({"key": pa.array(sampled_keys, pa.int64())})
    )
    return sorted(
        row.text
        for row in hashed.join(F.broadcast(keys_df), "key")
        .dropDuplicates(["key"])
        .collect()
    )


def _fit_bags(
    toxic_bags: list[list[str]], clean_bags: list[list[str]], config: TrainingConfig
) -> ToxicityModel:
    clean_counts = Counter(chain.from_iterable(clean_bags))
    toxic_bags = _drop_near_duplicate_bags(toxic_bags, clean_counts)
    toxic_counts = Counter(chain.from_iterable(toxic_bags))
    evidence = _score_token_evidence(toxic_counts, clean_counts)
    if not evidence:
        return _constant_model(len(toxic_bags), len(clean_bags))
    candidates = [[token for token in bag if token in evidence] for bag in toxic_bags]
    top_candidates = [_select_candidate_tokens(bag, evidence) for bag in candidates]
    candidate_vocab = sorted(set(chain.from_iterable(top_candidates)))
    clean_vocab = [token for token, _ in clean_counts.most_common()]

    token_scores, predicted_toxic = evidence, {
        token
        for token in candidate_vocab
        if evidence[token] >= _STRONG_EVIDENCE_THRESHOLD
    }
    negatives = clean_vocab[:: len(clean_vocab) // _NEGATIVES_PER_FIT + 1]
    for _ in range(config.refits):
        witnesses = _count_witness_tokens(
            top_candidates, list(map(len, candidates)), token_scores, predicted_toxic
        )
        positives = [token for token, _ in witnesses.most_common()]
        landmarks = (positives[: config.landmarks // 2] + negatives)[: config.landmarks]
        features = nystrom_features(landmarks, config.decay)
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        counts = [witnesses[token] for token in positives] + [
            clean_counts[token] for token in negatives
        ]
        weights, bias = fit_svm(
            features.at(positives + negatives), labels, config.cost * np.log1p(counts)
        )
        margins = features.weighted(weights[:, None])

        token_scores = dict(
            zip(candidate_vocab, margins.at(candidate_vocab)[:, 0].tolist())
        )
        predicted_toxic = {
            token for token in candidate_vocab if token_scores[token] + bias > 0
        }
        clean_margins = margins.at(clean_vocab)[:, 0]
        hard_negatives = [
            clean_vocab[index]
            for index in np.argsort(-clean_margins, kind="stable")[:_NEGATIVES_PER_FIT]
        ]
        negatives = list(dict.fromkeys(hard_negatives + negatives))

    margin_by_token = dict(
        zip(
            [*clean_vocab, *toxic_counts],
            clean_margins.tolist() + margins.at(list(toxic_counts))[:, 0].tolist(),
        )
    )
    max_margins = (
        [max(map(margin_by_token.get, bag)) for bag in bags]
        for bags in (toxic_bags, clean_bags)
    )
    return ToxicityModel(margins, *_calibrate(*max_margins))


def _constant_model(num_toxic: int, num_clean: int) -> ToxicityModel:
    return ToxicityModel(None, 0.0, math.log((num_toxic + 1) / (num_clean + 1)))


def _drop_near_duplicate_bags(
    toxic_bags: list[list[str]], clean_counts: Counter
) -> list[list[str]]:
    """Drop texts with many rare words, most of them already seen. Duplicates would make those words all look toxic."""
    deduped, seen = [], set()
    for bag in toxic_bags:
        rare = [token for token in bag if token not in clean_counts]
        if len(rare) < _NEAR_DUPLICATE_MIN_RARE_WORDS or 4 * len(
            seen.intersection(rare)
        ) < 3 * len(rare):
            deduped.append(bag)
            seen.update(rare)
    return deduped


def _select_candidate_tokens(
    candidates: list[str], evidence: dict[str, float]
) -> list[str]:
    """Return the tokens most likely to explain a text's label, dropping any with far less evidence than the best."""
    top_tokens = nlargest(_MAX_CANDIDATES_PER_TEXT, candidates, key=evidence.get)
    return [
        token for token in top_tokens if 4 * evidence[token] >= evidence[top_tokens[0]]
    ]


def _count_witness_tokens(
    top_candidates: list[list[str]],
    candidate_counts: list[int],
    token_scores: dict[str, float],
    predicted_toxic: set[str],
) -> Counter:
    """Count the witness tokens that represent the toxic texts.

    A text with no token in ``predicted_toxic`` falls back to its highest-scoring candidate. That choice is
    uncertain, so its weight is divided by the text's candidate count to limit the effect of label noise.
    """
    witnesses = Counter()
    for bag, count in zip(top_candidates, candidate_counts):
        if bag:
            witnesses.update(
                [token for token in bag if token in predicted_toxic]
                or {max(bag, key=token_scores.get): 1 / count}
            )
    return witnesses


def _score_token_evidence(
    toxic_counts: Counter, clean_counts: Counter
) -> dict[str, float]:
    """Score each token found mostly in toxic texts by the highest log-likelihood ratio among its character n-grams."""

    def extract_ngrams(token: str) -> set[str]:
        padded = f" {token} "
        return {
            padded,
            *(
                padded[start : start + _CHAR_NGRAM_LENGTH]
                for start in range(len(padded) - _CHAR_NGRAM_LENGTH + 1)
            ),
        }

    toxic_ngrams, clean_ngrams = Counter(), Counter()
    for token, count in toxic_counts.items():
        toxic_ngrams.update(dict.fromkeys(extract_ngrams(token), count))
    for token, count in clean_counts.items():
        for ngram in extract_ngrams(token):
            if ngram in toxic_ngrams:
                clean_ngrams[ngram] += count
    base_rate = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())

    def is_mostly_toxic(num_toxic: int, num_clean: int) -> bool:
        return 2 * num_toxic >= (1 + base_rate) * (num_toxic + num_clean)

    def log_likelihood_ratio(num_toxic: int, num_clean: int) -> float:
        toxic_rate = num_toxic / (num_toxic + num_clean)
        if not is_mostly_toxic(num_toxic, num_clean):
            return 0.0
        return num_toxic * math.log(toxic_rate / base_rate) + (
            num_clean and num_clean * math.log((1 - toxic_rate) / (1 - base_rate))
        )

    ratios = {
        ngram: log_likelihood_ratio(count, clean_ngrams[ngram])
        for ngram, count in toxic_ngrams.items()
    }
    candidates = (
        token
        for token, count in toxic_counts.items()
        if is_mostly_toxic(count, clean_counts[token])
    )
    return {token: max(map(ratios.get, extract_ngrams(token))) for token in candidates}


def _calibrate(
    toxic_margins: list[float], clean_margins: list[float]
) -> tuple[float, float]:
    """Fit a logistic curve to the texts' margins, using Platt scaling with smoothed targets."""
    features = np.column_stack(
        [
            toxic_margins + clean_margins,
            np.ones(len(toxic_margins) + len(clean_margins)),
        ]
    )
    targets = np.repeat(
        [
            (len(toxic_margins) + 1) / (len(toxic_margins) + 2),
            1 / (len(clean_margins) + 2),
        ],
        [len(toxic_margins), len(clean_margins)],
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ coefficients)
        hessian = (features.T * (probs * (1 - probs))) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
