"""Document tokenization using a ``tokenizers`` vocabulary file."""

import os
import re
import string
import unicodedata
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lanewatch.llm.arrays import bounds_from_sizes, to_binary_column, from_binary_column
from lanewatch.llm.tasks import Batches, Columns, map_tasks, slice_batches
from lanewatch.llm.word_cache import WordCache
from lanewatch.operators.frames import project

# Token ids are stored as raw little-endian uint32 bytes.
ID_TYPE = "<u4"

MAX_WORDS_REMEMBERED = 1_500_000

_WORDS_PER_CALL = 128
_MARKER = "~"

# Contains every ASCII whitespace character, to detect whitespace-sensitive tokenizers.
_PROBE_TEXT = " It's 12  o'clock,\tin the\r\nmiddle of\x0bthe\x0cday .\n\nCafé ́ 中 "

# Lowercase Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalization.
_LETTERS = [
    char for char in map(chr, range(0x500)) if unicodedata.category(char) == "Ll"
]
# Allowed trailing punctuation. The three excluded characters start contractions or special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<[")


class Encoder:
    """Encodes texts exactly as the tokenizer does, caching token ids per word where possible.

    Caching is valid for tokenizers that split on whitespace and discard it. If they also lowercase
    and split off punctuation, "Word," and "word" share a cached stem. The cost of encoding a text
    is independent of the cache size.
    """

    def __init__(self, definition: str, id_type: str = ID_TYPE):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        marker_ids = self._encode_whole(_MARKER)
        self._mark_id = marker_ids[0] if len(marker_ids) == 1 else -1
        per_word_ids = from_binary_column(
            self._encode_any(_PROBE_TEXT.split()), id_type
        )[0].tolist()
        self._ignores_white_space = per_word_ids == self._encode_whole(_PROBE_TEXT)
        self._spellings = self._plain_letters()
        self._letters = "".join(map(chr, self._spellings))
        uppercase = (
            char.upper() for char in self._letters if char.upper().lower() == char
        )
        self._cased_letters = self._letters + "".join(uppercase)
        self._words = self._stems = WordCache(
            self._encode_words, id_type, MAX_WORDS_REMEMBERED
        )
        if self._letters and self._ignores_case_and_splits_stops():
            self._words = WordCache(self._encode_by_stem, id_type, MAX_WORDS_REMEMBERED)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if not self._ignores_white_space:
            ids = [self._encode_whole(text) for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(ids), self._id_type
            ), bounds_from_sizes([*map(len, ids)])
        words = pc.ascii_split_whitespace(texts)
        ids, bounds = self._words.ids_of(words.flatten())
        return ids, bounds[bounds_from_sizes(words.value_lengths().to_numpy())]

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )

    def _plain_letters(self) -> dict[int, str]:
        """Map the code point of each letter that never splits a word to its normalized form."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            all(char.isalpha() or char in _PUNCTUATION for char in token)
            for token in added_tokens
        ):
            return {}
        normalized_letters = {
            letter: "".join(self._pieces(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): normalized
            for letter, normalized in normalized_letters.items()
            if self._pieces(f"a{letter * 200}a") == [f"a{normalized * 200}a"]
        }

    def _ignores_case_and_splits_stops(self) -> bool:
        stems = [f"{letter}a{letter}" for letter in self._cased_letters]
        probes = [*zip(stems, pc.utf8_lower(stems).to_pylist(), repeat(_PUNCTUATION))]
        probes += [
            ("a", "a", char * count) for char in _PUNCTUATION for count in (1, 3)
        ]
        return all(
            self._pieces(stem + suffix)
            == self._pieces(lowercased) + self._pieces(suffix)
            for stem, lowercased, suffix in probes
        )

    def _encode_by_stem(self, words: pa.Array) -> pa.Array:
        """Look up each word's lowercased stem and trailing punctuation separately."""
        letters = self._cased_letters
        is_simple = pc.match_substring_regex(
            words, f"^[{letters}]+[{re.escape(_PUNCTUATION)}]*$"
        )
        stems = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        suffixes = pc.if_else(
            is_simple, pc.utf8_ltrim(words, letters), pa.scalar("", words.type)
        )
        ids = to_binary_column(*self._stems.ids_of(pa.concat_arrays([stems, suffixes])))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.equal(pc.utf8_ltrim(words, self._letters), "").to_numpy(False)
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        groups = [(plain_idx, self._encode_plain), (other_idx, self._encode_any)]
        ids = [
            encode(words.take(indices).to_numpy(False).tolist())
            for indices, encode in groups
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.append(plain_idx, other_idx), kind="stable")
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode plain-letter words with the model, bypassing the normalizer and pre-tokenizer."""
        ids = []
        bounds = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word:
                ids += [token.id for token in tokenize(word.translate(self._spellings))]
            bounds.append(len(ids))
        return to_binary_column(np.array(ids, self._id_type), np.array(bounds))

    def _encode_any(self, words: list[str]) -> pa.Array:
        """Encode words in marker-delimited batches, as the tokenizer is fastest on running text."""
        ids = [np.zeros(0, ID_TYPE)]
        sizes = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = np.array(
                self._encode_whole(f" {_MARKER} ".join([*batch, ""])), ID_TYPE
            )
            is_marker = batch_ids == self._mark_id
            if np.count_nonzero(is_marker) == len(batch):
                ids.append(batch_ids[~is_marker])
                sizes.append(np.diff(np.flatnonzero(is_marker), prepend=-1) - 1)
            else:
                per_word_ids = [
                    np.array(self._encode_whole(word), ID_TYPE) for word in batch
                ]
                ids += per_word_ids
                sizes.append([len(word_ids) for word_ids in per_word_ids])
        bounds = bounds_from_sizes(np.concatenate(sizes))
        return to_binary_column(np.concatenate(ids).astype(self._id_type), bounds)


def narrowest_id_type(tokenizer_file: str, end_id: int) -> str:
    """Return the uint16 dtype if every id fits, halving storage and shuffle size; else uint32."""
    max_id = max(end_id, *Tokenizer.from_file(str(tokenizer_file)).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else ID_TYPE


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_type: str = ID_TYPE
) -> DataFrame:
    """Return doc_id, source, n_tokens and ids (``id_type`` bytes ending in ``end_id``) per row.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Only the driver needs
    the vocabulary file; its contents are broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], id_type)
        return broadcast.value["encoder"]

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            sizes = np.diff(bounds) + 1
            yield {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "n_tokens": sizes,
                "ids": to_binary_column(
                    np.insert(ids, bounds[1:], end_id), bounds_from_sizes(sizes)
                ),
            }

    texts = project(
        docs,
        doc_id="bigint(doc_id)",
        source="string(source)",
        text="make_valid_utf8(coalesce(string(text), ''))",
    )
    return map_tasks(
        texts,
        "doc_id long, source string, n_tokens long, ids binary",
        tokenize_partition,
    )
