"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence, each by logistic regression on the words in the text and the probabilities of
the preceding categories. Training uses out-of-fold probabilities, so later classifiers learn how reliable the earlier
ones are on unseen data.

Word features encode presence rather than frequency, so a few insults are detected in text of any length. Words are
lowercased alphanumeric runs. Each word's prefix is added as a stem feature, so inflected forms share evidence.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import (
    balanced_sample,
    text_or_empty,
    unique_column_name,
    with_arrow_columns,
)
from meancross.llm.hashing import ABSENT, HashTable, fingerprints
from meancross.llm.logistic import SparseRows, fit_logistic, logistic
from meancross.llm.texts import CodePoints, group_into_lists, distinct_per_group

MAX_EXAMPLES = 8_000
FOLDS = 3
STEM_LENGTH = 5
# Critical value of the G statistic: a word independent of the category exceeds it with probability 0.0001.
FULL_EVIDENCE_THRESHOLD = 15.1
L2_PENALTY = 10.0
THRESHOLD = 0.5


@dataclass(frozen=True)
class _Bags:
    """Binary bags of words for `count` texts. Text `owners[i]` contains the word hash `vocabulary[entries[i]]`."""

    vocabulary: np.ndarray
    entries: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, hash_lists: pa.Array) -> "_Bags":
        encoded = pc.dictionary_encode(
            hash_lists.flatten(), memory_pool=pa.system_memory_pool()
        )
        row_ids = np.repeat(
            np.arange(len(hash_lists), dtype=np.int32), pc.list_value_length(hash_lists)
        )
        return cls(
            encoded.dictionary.to_numpy().view(np.uint64),
            encoded.indices.to_numpy(),
            row_ids,
            len(hash_lists),
        )

    def subset(self, mask: np.ndarray) -> "_Bags":
        entry_mask = mask[self.owners]
        new_row_ids = np.cumsum(mask, dtype=np.int32) - 1
        return _Bags(
            self.vocabulary,
            self.entries[entry_mask],
            new_row_ids[self.owners[entry_mask]],
            int(mask.sum()),
        )

    def features(self, words: np.ndarray, prev_probs: np.ndarray) -> SparseRows:
        """Build a sparse matrix with an indicator column for each of `words`, then the columns of `prev_probs`."""
        columns = HashTable.of(words, np.arange(len(words))).get(self.vocabulary)[
            self.entries
        ]
        is_known, (prob_rows, prob_columns) = columns != ABSENT, np.indices(
            prev_probs.shape, np.int32
        ).reshape(2, -1)
        return SparseRows(
            np.append(self.owners[is_known], prob_rows),
            np.append(columns[is_known], len(words) + prob_columns),
            np.append(np.ones(is_known.sum()), prev_probs),
            (self.count, len(words) + prev_probs.shape[1]),
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category. `weights` covers the hashed `words`, then the preceding categories."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _places(self) -> HashTable:
        return HashTable.of(self.words, np.arange(len(self.words)))

    def predict(self, bags: _Bags, prev_probs: np.ndarray) -> np.ndarray:
        """Return the probability of the category for each text."""
        word_weights, chain_weights = np.split(self.weights, [len(self.words)])
        # Out-of-vocabulary words index the appended zero weight.
        vocab_weights = np.append(word_weights, 0)[self._places.get(bags.vocabulary)]
        word_scores = np.bincount(bags.owners, vocab_weights[bags.entries], bags.count)
        return logistic(
            word_scores + (prev_probs * chain_weights).sum(axis=1) + self.intercept
        )


ClassifierChain = dict[str, CategoryClassifier]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    folds: int = FOLDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit one classifier per category, in order, on the 0/1 column of the same name in `labels`.

    At most `max_examples` labelled rows are sampled by hash: half from rows with any positive label and half from
    the rest. A null label excludes the row for that category only, and labels with no matching document are ignored.
    Texts are deduplicated and are positive if any duplicate is. A category with no positive row is never predicted.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs at least one category and two folds")
    label_array = F.array(*(F.col(category).cast("int") for category in categories))
    labelled = labels.select(F.col(doc_id).alias("id"), label_array.alias("marks"))
    sample = balanced_sample(labelled, F.array_max("marks") > 0, max_examples)
    texts = docs.select(
        F.col(doc_id).alias("id"), text_or_empty(text).alias("text")
    ).join(F.broadcast(sample), "id")
    bags, targets = _collect_training_examples(texts, len(categories), max_examples)

    chain = {}
    prev_probs = np.empty((bags.count, 0))
    fold_ids = np.arange(bags.count) % folds
    for category, target in zip(categories, targets):
        chain[category] = _fit_category_classifier(
            bags, prev_probs, target > 0, target >= 0
        )
        if len(chain) < len(categories):
            prev_probs = np.column_stack(
                [prev_probs, _predict_out_of_fold(bags, prev_probs, target, fold_ids)]
            )
    return chain


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text: str = "text", prefix: str = "p_"
) -> DataFrame:
    """Score the full text and add a `<prefix><category>` probability column for each category.

    Null or empty text is scored as having no words. Rows are scored independently, including duplicates, and
    empty input returns no rows.
    """
    alnum_bitmap = _alphanumeric_bitmap()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        bags = _Bags.of(_word_hashes(texts, alnum_bitmap))
        probs = np.empty((len(texts), 0))
        for classifier in chain.values():
            probs = np.column_stack([probs, classifier.predict(bags, probs)])
        return list(probs.T)

    return with_arrow_columns(
        docs,
        [text],
        ", ".join(f"`{prefix}{category}` double" for category in chain),
        score_batch,
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose `category` probability is at most `threshold`, with columns unchanged. See `score_toxicity`."""
    prefix = "p_"
    while any(
        unique_column_name(docs, prefix + name) != prefix + name for name in chain
    ):
        prefix = f"_{prefix}"
    scored_df = score_toxicity(docs, chain, text, prefix)
    return scored_df.filter(F.col(f"`{prefix}{category}`") <= threshold).drop(
        *(prefix + name for name in chain)
    )


def _collect_training_examples(
    texts: DataFrame, n_categories: int, limit: int
) -> tuple[_Bags, list[np.ndarray]]:
    """Collect distinct bags of words in deterministic hash order, with their labels per category (-1 if null)."""
    alnum_bitmap = _alphanumeric_bitmap()
    bags_df = with_arrow_columns(
        texts,
        ["text"],
        "bag array<long>",
        lambda block: [_word_hashes(block, alnum_bitmap)],
    )
    label_aggs = [
        F.max(F.col("marks")[i]).alias(f"outcome_{i}") for i in range(n_categories)
    ]
    bags, *columns = (
        bags_df.groupBy("bag")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("bag"))
        .limit(limit)
        .toArrow()
        .columns
    )
    # Copy the data and use the system memory pool so the collected table can be freed before fitting.
    targets = [column.fill_null(-1).to_numpy().copy() for column in columns]
    return _Bags.of(bags.combine_chunks(pa.system_memory_pool())), targets


def _alphanumeric_bitmap() -> np.ndarray:
    """Return a packed bitmap marking the alphanumeric code points."""
    return np.packbits(
        np.char.isalnum(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )


def _word_hashes(texts: pa.Array, alnum_bitmap: np.ndarray) -> pa.Array:
    """Return the hashes of the distinct words and stems in each text."""
    characters = CodePoints(pc.utf8_lower(texts))
    is_alnum = np.unpackbits(alnum_bitmap).view(bool)[characters.codes]
    is_start = characters.text_starts()
    is_start[1:] |= is_alnum[1:] != is_alnum[:-1]
    starts = np.flatnonzero(is_start)
    (runs, row_ids), is_word = characters.cut(starts), is_alnum[starts]
    words = runs.filter(is_word).dictionary_encode()
    forms = words.dictionary, pc.utf8_replace_slice(
        words.dictionary, STEM_LENGTH, 2**31 - 1, "-"
    )
    form_hashes = np.column_stack([fingerprints(form) for form in forms])[words.indices]
    hashes, row_ids = distinct_per_group(
        form_hashes.ravel(), row_ids[is_word].repeat(len(forms))
    )
    return group_into_lists(hashes.view(np.int64), row_ids, len(texts))


def _predict_out_of_fold(
    bags: _Bags, prev_probs: np.ndarray, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each example's probability with a classifier fitted on the other folds."""
    probs = np.empty(bags.count)
    for fold_id in np.unique(fold_ids):
        held_out = fold_ids == fold_id
        classifier = _fit_category_classifier(
            bags, prev_probs, target > 0, (target >= 0) & ~held_out
        )
        probs[held_out] = classifier.predict(
            bags.subset(held_out), prev_probs[held_out]
        )
    return probs


def _fit_category_classifier(
    bags: _Bags, prev_probs: np.ndarray, target: np.ndarray, train_mask: np.ndarray
) -> CategoryClassifier:
    """Fit on the rows in `train_mask`, regularising discriminative words less (Wang and Manning, ACL 2012)."""
    bags = bags.subset(train_mask)
    prev_probs = prev_probs[train_mask]
    target = target[train_mask]
    words, ratios = _compute_log_count_ratios(bags, target)
    features = bags.features(words, prev_probs)
    scales = np.append(ratios, np.full(prev_probs.shape[1], ratios.max(initial=1.0)))
    scaled_features = features._replace(
        values=features.values * scales[features.columns]
    )
    weights, intercept = fit_logistic(scaled_features, target, L2_PENALTY)
    return CategoryClassifier(words, weights * scales, intercept)


def _compute_log_count_ratios(
    bags: _Bags, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all words overrepresented in the positive class, however rare, and their log-count ratios.

    Ratios shrink in proportion to the G statistic below `FULL_EVIDENCE_THRESHOLD`, favouring well-supported words.
    """
    vocab_size = len(bags.vocabulary)
    is_positive = target[bags.owners]
    n_pos, n_neg = (
        np.bincount(bags.entries[mask], minlength=vocab_size)
        for mask in (is_positive, ~is_positive)
    )
    prior = (target.sum() + 1) / (len(target) + 2)
    pos_rate = (n_pos + prior) / (n_pos + n_neg + 1)
    pos_log_ratio = np.log(pos_rate / prior)
    neg_log_ratio = np.log((1 - pos_rate) / (1 - prior))
    shrinkage = np.clip(
        2 * (n_pos * pos_log_ratio + n_neg * neg_log_ratio) / FULL_EVIDENCE_THRESHOLD,
        0,
        1,
    )
    is_overrepresented = pos_rate > prior
    return (
        bags.vocabulary[is_overrepresented],
        ((pos_log_ratio - neg_log_ratio) * shrinkage)[is_overrepresented],
    )
