"""Bigram language models for two classes of texts, with a shared backoff distribution.

Only discriminative terms, whose frequencies differ significantly between the classes, keep
per-class counts. A bigram backs off to its second word, a word to its stem, and a stem to the
unknown token. All pruned or discounted mass is pooled into the shared distribution, so a rare term
is equally likely in both classes and adds no noise to the likelihood ratio.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reservelake.llm import batches

STEM, WORD, PAIR = range(3)
STEM_CHARS = 5
# Non-ASCII quotation marks and other punctuation to trim from both ends of a word.
EDGE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—·、。！？ "
LOW_32_BIT_MASK = np.uint64(2**32 - 1)
HALF_BITS = np.uint64(32)
MIN_BACKOFF = 1e-9


class Tokens(NamedTuple):
    """A batch of texts tokenized into 32-bit word hashes: token ``i`` is ``words[index[i]]``."""

    words: np.ndarray
    stems: np.ndarray
    index: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize full texts on whitespace and punctuation, ignoring case."""
        tokenized = batches.split_words(
            batches.replace_with_spaces(texts, string.punctuation)
        )
        words = pc.utf8_lower(pc.utf8_trim(tokenized.vocabulary, EDGE_PUNCTUATION))
        stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARS)
        hashes = (
            batches.hash_strings(strings) & LOW_32_BIT_MASK
            for strings in (words, stems)
        )
        return cls(
            *hashes,
            tokenized.index,
            np.repeat(np.arange(len(texts)), tokenized.per_text)
        )

    def expressions(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the key and text index of every term occurrence, grouped by term kind.

        A word key packs the stem and word hashes into 64 bits; a bigram key packs both word hashes.
        """
        words = self.words[self.index]
        stems = self.stems[self.index]
        same_text = self.owners[1:] == self.owners[:-1]
        return {
            STEM: (stems, self.owners),
            WORD: (stems << HALF_BITS | words, self.owners),
            PAIR: (
                (words[:-1] << HALF_BITS | words[1:])[same_text],
                self.owners[1:][same_text],
            ),
        }


class TermCounts(NamedTuple):
    """Terms of one kind, their per-class counts, and whether each is discriminative."""

    keys: np.ndarray
    uses: np.ndarray
    telling: np.ndarray


class ClassModels:
    """Interpolated Kneser-Ney models. Each table has one column per class.

    Tokens are indexed in this order: the unknown token, retained stems, retained words.
    """

    def __init__(
        self,
        stems: TermCounts,
        words: TermCounts,
        bigrams: TermCounts,
        totals: np.ndarray,
        discount: float,
    ):
        self.stems = stems.keys
        self.words = words.keys & LOW_32_BIT_MASK
        counts = np.concatenate(
            [[totals - stems.uses.sum(axis=0)], stems.uses, words.uses]
        )
        np.subtract.at(
            counts, _lookup_indices(words.keys >> HALF_BITS, self.stems) + 1, words.uses
        )
        counts = counts.clip(min=0).astype(float)
        self.size = len(counts)

        first_ids, second_ids = (
            _lookup_indices(word_hashes, self.words) + 1 + len(self.stems)
            for word_hashes in (
                bigrams.keys >> HALF_BITS,
                bigrams.keys & LOW_32_BIT_MASK,
            )
        )
        self.pairs = first_ids * self.size + second_ids
        self.pair_shares = (bigrams.uses - discount).clip(min=0) / counts[
            first_ids
        ].clip(min=1)
        self.backoff_weights = np.ones_like(counts)
        np.subtract.at(self.backoff_weights, first_ids, self.pair_shares)

        # A retained bigram adds 1 to its second word's continuation count, regardless of frequency.
        continuations = counts.copy()
        np.subtract.at(continuations, second_ids, (bigrams.uses - 1).clip(min=0))
        continuations = continuations.clip(min=0)
        is_discriminative = np.concatenate([[False], stems.telling, words.telling])
        class_mass = np.where(
            is_discriminative[:, None], (continuations - discount).clip(min=0), 0
        )
        shared_mass = (continuations - class_mass).sum(axis=1).clip(min=discount)
        class_mass /= continuations.sum(axis=0).clip(min=1)
        self.lower_order = class_mass + np.outer(
            shared_mass / shared_mass.sum(), 1 - class_mass.sum(axis=0)
        )

    def probabilities(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's per-class probability, conditioned on the previous token."""
        probs = (
            self.backoff_weights[prev_tokens].clip(min=MIN_BACKOFF)
            * self.lower_order[tokens]
        )
        in_vocab_idx = np.flatnonzero((prev_tokens > 0) & (tokens > 0))
        bigram_idx = _lookup_indices(
            prev_tokens[in_vocab_idx] * self.size + tokens[in_vocab_idx], self.pairs
        )
        probs[in_vocab_idx[bigram_idx >= 0]] += self.pair_shares[
            bigram_idx[bigram_idx >= 0]
        ]
        return probs

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return ``log_ratio`` and ``excess`` for each text; both are null if it has no words.

        ``log_ratio`` is the per-word log-likelihood in class 1 minus that in class 0. ``excess`` is
        its margin over the ratio of a text with no discriminative terms, scaled by the square root
        of the word count because a mean over more words has lower variance.
        """
        tokenized = Tokens.of(texts)
        word_idx = _lookup_indices(tokenized.words, self.words)
        stem_idx = _lookup_indices(tokenized.stems, self.stems)
        tokens = np.where(word_idx >= 0, word_idx + 1 + len(self.stems), stem_idx + 1)[
            tokenized.index
        ]
        prev_tokens = np.where(
            np.diff(tokenized.owners, prepend=-1) == 0, np.roll(tokens, 1), 0
        )
        likelihoods = self.probabilities(prev_tokens, tokens)
        sums = np.bincount(
            tokenized.owners, np.log(likelihoods[:, 1] / likelihoods[:, 0]), len(texts)
        )
        lengths = np.bincount(tokenized.owners, minlength=len(texts))
        ratios = sums / lengths.clip(min=1)
        baseline = np.log(self.lower_order[0, 1] / self.lower_order[0, 0])
        return batches.to_struct_array(
            log_ratio=pa.array(ratios, mask=lengths == 0),
            excess=pa.array((ratios - baseline) * np.sqrt(lengths), mask=lengths == 0),
        )


def _lookup_indices(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each key's index in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(keys, pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
