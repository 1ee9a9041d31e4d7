"""Toxicity voters (labelling functions): predefined lexicons, regexes, and lexicons mined from labels.

A *term* is a whole word, or a stem (a word's leading bytes) that also matches its inflected forms.
Terms are 64-bit hashes whose lowest four bits encode the term kind and reserve a bit for a label.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanewatch.llm.arrays import (
    distinct,
    to_list_column,
    list_sums,
    from_list_column,
    owners,
    mix64,
)
from lanewatch.llm.tasks import Columns, count_keys, apply_text_udf, map_texts
from lanewatch.llm.text import PREFIX_BYTE_MASKS, NOT_ALPHANUMERIC, Words
from lanewatch.operators.frames import aggregate, project

# Common abusive English words, by category. Each category is one voter.
_ABUSIVE_WORDS = {
    "stupidity": "cretin dimwit dumb fool halfwit idiot idiots imbecile moron morons stupid",
    "contempt": "clown coward freak jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage repulsive scum trash vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucking shit",
}
LEXICONS = {category: words.split() for category, words in _ABUSIVE_WORDS.items()}

# RE2 patterns for phrases and typography common in abusive text. Each pattern is one voter.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:total|complete))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked_word": r"[A-Za-z][*#$]{2,}[a-z]",
    "shouting": r"[A-Z]{4,}!{2,}",
}

STEM_BYTES = (4, 5, 6, 7, 8)
TERM_KINDS = ("words", *(f"stems_{size}" for size in STEM_BYTES))

# A mined term must occur in at least this many toxic documents, and in few non-toxic ones.
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.85
MIN_GAIN = 1.5

# A document's votes are packed into a bitmask, and the label model processes each distinct mask.
MAX_VOTERS = 20

_TAG_BITS = 4


def _tag_hashes(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (hashes << _TAG_BITS | kind << 1).view(np.int64)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return every term occurrence and the index of the text that contains it."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    prefixes = words.heads()
    word_doc_indices = owners(words.bounds)
    terms = [_tag_hashes(words.hashes(), 0)]
    doc_indices = [word_doc_indices]
    for kind, size in enumerate(STEM_BYTES, 1):
        long_enough = np.flatnonzero(words.lengths >= size)
        terms.append(
            _tag_hashes(mix64(prefixes[long_enough] & PREFIX_BYTE_MASKS[size]), kind)
        )
        doc_indices.append(word_doc_indices[long_enough])
    return np.concatenate(terms), np.concatenate(doc_indices)


def _hash_word_terms(words: Iterable[str]) -> np.ndarray:
    return _tag_hashes(
        Words.of(pa.array([" ".join(words)]), NOT_ALPHANUMERIC).hashes(), 0
    )


def _lookup_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary indices of each text's distinct terms, and the per-text offsets."""
    terms, doc_indices = _extract_terms(texts)
    term_ids = pd.Index(vocabulary).get_indexer(terms)
    matched = np.flatnonzero(term_ids >= 0)
    pairs = distinct(doc_indices[matched] << 32 | term_ids[matched])
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))


def deduplicate_labelled_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate texts with the same label and words, ignoring word order and case."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        return pa.array(
            list_sums(words.hashes(), words.bounds, np.uint64).view(np.int64)
        )

    fingerprinted = labelled.withColumn(
        "words", apply_text_udf("long", compute_fingerprints)
    )
    deduped = aggregate(
        fingerprinted, ["words", "label"], doc_id="min(doc_id)", text="min(text)"
    )
    return deduped.drop("words")


def _find_discriminative_terms(labelled: DataFrame) -> pa.Table:
    """Return all terms that occur almost only in toxic documents, with their document counts."""

    def extract_labelled_terms(batch: pa.RecordBatch) -> np.ndarray:
        terms, doc_indices = _extract_terms(batch["text"])
        is_duplicate = pd.Index(
            terms ^ mix64(doc_indices.view(np.uint64)).view(np.int64)
        ).duplicated()
        return (terms | batch["label"].to_numpy()[doc_indices])[~is_duplicate]

    counts = project(
        count_keys(labelled, extract_labelled_terms),
        "n",
        term="key & -2",
        label="key & 1",
    )
    terms = aggregate(
        counts, ["term"], n_toxic="sum(n * label)", n_clean="sum(n * (1 - label))"
    )
    candidates = terms.where(
        f"n_toxic >= {MIN_TOXIC_DOCUMENTS} AND n_toxic >= {MIN_PRECISION} * (n_toxic + n_clean)"
    )
    return candidates.toArrow().sort_by(
        [("n_toxic", "descending"), ("term", "ascending")]
    )


def _greedy_cover(
    term_ids: np.ndarray, doc_indices: np.ndarray, n_clean: np.ndarray
) -> list[int]:
    """Greedily select terms that cover toxic documents, halving a document's weight on each cover.

    This avoids selecting benign words from a toxic document that has many near-duplicates.
    """
    selected = []
    doc_weights = np.ones(doc_indices.max(initial=0) + 1)
    cost = n_clean.astype(float)
    while len(term_ids):
        gains = np.bincount(term_ids, doc_weights[doc_indices], len(cost)) - cost
        if gains.max() < MIN_GAIN:
            break
        selected.append(int(gains.argmax()))
        cost[selected[-1]] = np.inf
        doc_weights[doc_indices[term_ids == selected[-1]]] /= 2
    return selected


def mine_lexicons(labelled: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a lexicon per term kind and all discriminative terms from a bounded (text, label) table.

    Every row is counted, so apply ``deduplicate_labelled_texts`` first. The greedy cover considers
    every qualifying term.
    """
    candidates = _find_discriminative_terms(labelled)
    terms = candidates["term"].to_numpy()
    n_clean = candidates["n_clean"].to_numpy()

    def lookup_batch(batch: pa.RecordBatch) -> Columns:
        term_ids, offsets = _lookup_terms(batch["text"], terms)
        return {"places": to_list_column(term_ids.astype(np.int32), offsets)}

    toxic_docs = map_texts(
        labelled.where("label = 1"), "places array<int>", lookup_batch
    ).toArrow()
    term_ids, offsets = from_list_column(toxic_docs["places"])
    doc_indices = owners(offsets)
    kinds = terms[term_ids] % (1 << _TAG_BITS) >> 1
    lexicons = {
        f"mined_{name}": terms[
            _greedy_cover(term_ids[kinds == kind], doc_indices[kinds == kind], n_clean)
        ]
        for kind, name in enumerate(TERM_KINDS)
    }
    return lexicons, terms


@dataclass(frozen=True)
class Voters:
    """Lexicon voters followed by pattern voters. Voter i sets bit i of a text's vote bitmask."""

    names: tuple[str, ...]
    patterns: tuple[str, ...]
    vocabulary: np.ndarray
    votes_of_term: np.ndarray

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, Iterable[str]],
        patterns: Mapping[str, str],
        labelled: DataFrame | None,
    ) -> "Voters":
        """Build voters from the given lexicons and patterns, plus any mined from ``labelled``."""
        lexicon_terms = {
            name: _hash_word_terms(words) for name, words in lexicons.items()
        }
        mined, candidates = (
            ({}, _hash_word_terms([])) if labelled is None else mine_lexicons(labelled)
        )
        lexicon_terms |= mined
        if not 0 < len(lexicon_terms) + len(patterns) <= MAX_VOTERS:
            raise ValueError(
                f"There must be from 1 to {MAX_VOTERS} voters, mined ones included"
            )
        vocabulary = distinct(np.concatenate([candidates, *lexicon_terms.values()]))
        votes = np.zeros(len(vocabulary), np.int64)
        for bit, terms in enumerate(lexicon_terms.values()):
            votes[np.searchsorted(vocabulary, terms)] |= 1 << bit
        return cls(
            (*lexicon_terms, *patterns), tuple(patterns.values()), vocabulary, votes
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's vote bitmask, its terms' vocabulary indices, and their offsets."""
        term_ids, offsets = _lookup_terms(texts, self.vocabulary)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, owners(offsets), self.votes_of_term[term_ids])
        for bit, pattern in enumerate(
            self.patterns, len(self.names) - len(self.patterns)
        ):
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes[matches.to_numpy(zero_copy_only=False)] |= 1 << bit
        return votes, term_ids, offsets

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix of shape (n_texts, n_voters)."""
        return votes[:, None] >> np.arange(len(self.names)) & 1 == 1
