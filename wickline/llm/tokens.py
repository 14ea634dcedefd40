"""Full-text tokenization that produces exactly the same ids as the ``tokenizers`` library for a tokenizer file.

That library processes about 1 MB/s, so plain byte-level vocabularies use an equivalent fast path. No token spans a
space that follows a visible character, so texts are split into words at those spaces and each distinct word in a
batch is encoded once. Most words are encoded by ``tiktoken``, using the vocabulary from the tokenizer file.
"""

import itertools
import json
import os
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern, and the bytes that map to themselves in byte-level vocabularies.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Words that tokenize the same when concatenated, limited to scripts classified identically in all Unicode versions.
_SIMPLE_WORD = r"^ [\t\n\r -~\xA1-\x{4FF}]*[!-~\xA1-\x{4FF}]$"
_TEXT_BATCH_SIZE = 100


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and added tokens. For plain byte-level BPE, ``ranks`` maps tokens to ids."""

    definition: str
    added: tuple[str, ...]
    ranks: dict[bytes, int] | None


@cache
def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    added_tokens = tuple(token["content"] for token in config["added_tokens"])
    if not _is_plain_byte_level_bpe(config):
        return Vocabulary(definition, added_tokens, None)
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(zip(itertools.count(256), remapped_bytes))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return Vocabulary(
        definition,
        added_tokens,
        (
            ranks
            if _can_merge_by_rank(definition, config["model"]["merges"], vocab)
            else None
        ),
    )


class Encoder:
    """Encodes texts as token ids within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._vocabulary.ranks is None:
            return self._by_tokenizer(texts)
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._distinct_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _distinct_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD)
        for token in self._vocabulary.added:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, token))
        fallback_ids = self._by_tokenizer(words.filter(pc.invert(is_simple)))
        simple_ids = self._by_rank(words.filter(is_simple))
        return pc.scatter(
            pa.concat_arrays([fallback_ids, simple_ids]),
            pc.sort_indices(is_simple).cast(pa.int64()),
        )

    def _by_rank(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_bytes_and_offsets(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for batch in itertools.batched(texts.to_pylist(), _TEXT_BATCH_SIZE):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._vocabulary.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ranks = self._vocabulary.ranks
        return np.bincount(list(ranks.values()), list(map(len, ranks))).astype(np.int64)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is a byte-level BPE that encodes each word independently of its context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model["type"] == "BPE"
    )
    is_context_sensitive = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or config["normalizer"]
    return is_byte_level and not (
        modifies_text or model["dropout"] or is_context_sensitive
    )


def _can_merge_by_rank(definition: str, merges: list, vocab: dict[str, int]) -> bool:
    """Check whether greedily merging by lowest token id is equivalent to applying the merge list.

    This holds if ids increase along the merge list and every token encodes to itself. Two adjacent tokens that
    concatenate to another token must then be the merge pair listed for that token.
    """
    merged_ids = [vocab.get("".join(pair).replace(" ", ""), -1) for pair in merges]
    tokenize = Tokenizer.from_str(definition).model.tokenize
    return (
        len(vocab) == 256 + len(merged_ids)
        and merged_ids == sorted(set(merged_ids))
        and all(len(tokenize(t)) == 1 for t in vocab)
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, with the total length as the final offset."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the index of each text's first word, with the total word count as the final entry."""
    data, offsets = _get_bytes_and_offsets(texts)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No two-byte character from U+00C0 onward is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
