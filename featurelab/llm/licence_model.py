"""Sparse logistic regression that predicts a paragraph's licence family from its word n-grams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featurelab.llm.arrays import (
    find_sorted,
    hash_ngrams,
    row_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from featurelab.llm.learning import Adam, softmax
from featurelab.llm.shingles import TokenSets
from featurelab.llm.texts import TextBatch

_PREFILTER_MASK = np.uint64(2**16 - 1)

_TRAINING_STEPS = 120
_L2_PENALTY = 1e-4

_EXAMPLES_PER_FAMILY = 240
_WORD_NOISE_RATE = 0.08
_VERSIONS = ("", "", "2.0", "3.0", "4.0", "version 2", "version 3")


class LicenceTemplates:
    """Template texts by licence family. Their unigrams and bigrams are the classifier features."""

    def __init__(self, wordings: Mapping[str, Sequence[str]]):
        self.wordings = wordings
        self.families = list(wordings)
        texts = pa.array([text for family in wordings.values() for text in family])
        self._vocabulary = np.unique(_hash_ngrams(texts)[0])
        self._screen = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        self._screen[self._vocabulary & _PREFILTER_MASK] = True
        self._owners = np.repeat(
            np.arange(len(wordings)), [len(family) for family in wordings.values()]
        )
        present = self._dense(self.features(texts))
        n_families = sum(
            present[self._owners == i].any(axis=0) for i in range(len(wordings))
        )
        # Down-weight n-grams shared by many families, such as "licensed under": they are weak signals.
        weightings = (present, present / n_families)
        self._shares = [
            weights / weights.sum(axis=1, keepdims=True) for weights in weightings
        ]

    @property
    def n_features(self) -> int:
        return len(self._vocabulary)

    def features(self, paragraphs: pa.Array) -> TokenSets:
        """Return the indices of the features present in each paragraph."""
        hashes, rows = _hash_ngrams(paragraphs)
        candidates = np.flatnonzero(
            self._screen[(hashes & _PREFILTER_MASK).view(np.int64)]
        )
        feature_ids = find_sorted(self._vocabulary, hashes[candidates])
        flat_indices = np.unique(
            (rows[candidates] * self.n_features + feature_ids)[feature_ids >= 0]
        )
        rows, feature_ids = np.divmod(flat_indices, self.n_features)
        return TokenSets(feature_ids, row_indices_to_offsets(rows, len(paragraphs)))

    def similarity(
        self, features: TokenSets, families: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each paragraph's highest template containment score, within its family if given.

        The score is the fraction of a template's features found in the paragraph, either unweighted
        or weighted by inverse family frequency, whichever is lower.
        """
        containment = np.minimum(
            *[self._dense(features) @ weights.T for weights in self._shares]
        )
        if families is not None:
            containment *= families[:, None] == self._owners
        return np.minimum(containment.max(axis=1), 1)

    def _dense(self, features: TokenSets) -> np.ndarray:
        present = np.zeros((len(features.sizes), self.n_features), np.float32)
        present[offsets_to_row_indices(features.offsets), features.tokens] = 1
        return present


@dataclass(frozen=True)
class LicenceModel:
    """Weights by feature and class. Classes are the template families, followed by unknown."""

    templates: LicenceTemplates
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: TokenSets) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        logits = np.tile(self.bias, (len(features.sizes), 1))
        non_empty = features.sizes > 0
        if non_empty.any():
            starts = features.offsets[:-1][non_empty]
            logits[non_empty] += np.add.reduceat(self.weights[features.tokens], starts)
        return softmax(logits)


def fit_licence_model(
    templates: LicenceTemplates,
    hard_negatives: Sequence[str],
    background: list[np.ndarray],
    seed: int = 42,
) -> LicenceModel:
    """Train on 75% of the generated examples and calibrate on the held-out 25%.

    Positive examples are a family's templates with random words masked, often mixed with a
    `background` paragraph. The unknown class consists of the background, the `hard_negatives`,
    templates with filler between their words, and mostly out-of-vocabulary text.
    """
    rng = np.random.default_rng(seed)
    examples, labels = _generate_examples(templates, hard_negatives, background, rng)
    holdout_idx, train_idx = np.split(rng.permutation(len(labels)), [len(labels) // 4])
    features = _stack_examples(examples, train_idx)
    n_classes = len(templates.families) + 1
    n_features = templates.n_features
    rows = offsets_to_row_indices(features.offsets)
    model = LicenceModel(
        templates, np.zeros((n_features, n_classes)), np.zeros(n_classes)
    )
    optimizer = Adam([model.weights, model.bias])
    for learning_rate in np.linspace(0.3, 0.01, _TRAINING_STEPS):
        errors = (
            model.probabilities(features) - np.eye(n_classes)[labels[train_idx]]
        ) / len(train_idx)
        class_grads = [
            np.bincount(features.tokens, error[rows], n_features) for error in errors.T
        ]
        weight_grad = np.column_stack(class_grads) + _L2_PENALTY * model.weights
        optimizer.update([weight_grad, errors.sum(axis=0)], learning_rate)
    return _calibrate_model(
        model, _stack_examples(examples, holdout_idx), labels[holdout_idx]
    )


def _calibrate_model(
    model: LicenceModel, features: TokenSets, labels: np.ndarray
) -> LicenceModel:
    """Grid-search the temperature and unknown-class bias shift to minimize held-out log loss."""
    unknown_mask = np.eye(len(model.bias))[-1]
    candidates = (
        replace(
            model,
            weights=scale * model.weights,
            bias=scale * model.bias + shift * unknown_mask,
        )
        for scale, shift in product(np.geomspace(0.5, 2, 7), np.linspace(-2, 2, 9))
    )

    def log_loss(candidate: LicenceModel) -> float:
        true_class_probs = candidate.probabilities(features)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_class_probs + 1e-12).sum()

    return min(candidates, key=log_loss)


def _generate_examples(
    templates: LicenceTemplates,
    hard_negatives: Sequence[str],
    background: list[np.ndarray],
    rng: np.random.Generator,
) -> tuple[list[np.ndarray], np.ndarray]:
    def add_noise(text: str) -> str:
        words = f"{text} {rng.choice(_VERSIONS)}".split()
        return " ".join(
            "x" if rng.random() < _WORD_NOISE_RATE else word for word in words
        )

    template_texts = [text for family in templates.wordings.values() for text in family]
    unigram_negatives = [
        " x ".join(
            " ".join(rng.choice(template_texts, n_texts)).replace("-", " ").split()
        )
        for n_texts in rng.geometric(0.2, _EXAMPLES_PER_FAMILY)
    ]
    filler_negatives = ["x", "x", "the", "a x in", "of x and", "this x is x to"]
    sources = [
        *templates.wordings.values(),
        hard_negatives or [""],
        unigram_negatives,
        filler_negatives,
    ]
    texts = [
        add_noise(text)
        for source in sources
        for text in rng.choice(source, _EXAMPLES_PER_FAMILY)
    ]
    feature_ids, offsets = templates.features(pa.array(texts))
    examples = np.split(feature_ids, offsets[1:-1])
    for i in range(0, len(examples) if background else 0, 2):
        examples[i] = np.union1d(examples[i], background[rng.integers(len(background))])
    labels = np.arange(len(examples) + len(background)) // _EXAMPLES_PER_FAMILY
    return examples + background, np.minimum(labels, len(templates.families))


def _stack_examples(examples: list[np.ndarray], indices: np.ndarray) -> TokenSets:
    rows = [examples[i] for i in indices]
    return TokenSets(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram hashes with their row indices, ignoring case and punctuation."""
    texts = TextBatch(pc.ascii_lower(paragraphs))
    starts, ends, offsets = texts.bare_words()
    hashes = texts.hashes(starts, ends)
    rows = offsets_to_row_indices(offsets)
    same_row = rows[1:] == rows[:-1]
    return np.append(hashes, hash_ngrams(hashes, 2)[same_row]), np.append(
        rows, rows[1:][same_row]
    )
