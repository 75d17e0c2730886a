"""Byte-level BPE tokenizers, applied word by word.

These tokenizers never merge across the boundaries of their split pattern, so a text's token ids
are the concatenation of its words' ids, and repeated words only need to be encoded once.
"""

import json
import os
import re
from codecs import charmap_decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenantlens.llm.batches import gather_lists, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
ID_LIST_TYPE = pa.list_(pa.int32())
WORD_CACHE_BYTES = 64 << 20

_WORD_BATCH_SIZE = 20_000
# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_UNICODE = "".join(
    chr(n if n in _PRINTABLE else 256 + _UNPRINTABLE.index(n)) for n in range(256)
)
# A run of Latin, Greek, Cyrillic, kana, Han or Hangul letters, which the pre-tokenizer never splits.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џぁ-ゖァ-ヺ一-龥가-힣]+$"


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


_SPACES = _byte_class(rb"[ \t\n]")
_LETTERS = _byte_class(rb"[A-Za-z]")
_PUNCTUATION = _byte_class(rb"[!-.]")
# Leading bytes of characters guaranteed to be neither whitespace nor part of a special token.
_WORD_START_BYTES = _byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Truncation and padding are disabled. A tokenizer that cannot encode each word
    independently is rejected.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    return Tokenizer.from_str(
        json.dumps(config | {"truncation": None, "padding": None})
    )


def special_tokens(tokenizer: Tokenizer) -> dict[int, str]:
    """Return the added tokens by id. Each encodes to a single id wherever it appears in a text."""
    return {
        id_: token.content
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }


def token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of every token, indexed by token id."""
    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(_BYTE_TO_UNICODE)
    }
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    tokens = {
        id_: token.translate(unicode_to_byte).encode("latin-1")
        for token, id_ in vocab.items()
    }
    tokens |= {
        id_: content.encode() for id_, content in special_tokens(tokenizer).items()
    }
    return pa.array(
        [tokens.get(id_, b"") for id_ in range(max(tokens) + 1)], pa.binary()
    )


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode each word independently and return its token ids.

    Words that need no pre-tokenization go straight to the tokenizer's model, which is far faster.
    """
    bpe_tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes, is_single_word: bool) -> list[int]:
        if is_single_word:
            return [
                token.id
                for token in bpe_tokenize(
                    charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        return tokenizer.encode(word.decode(), add_special_tokens=False).ids

    encoded = [pa.array([], ID_LIST_TYPE)]
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words.slice(start, _WORD_BATCH_SIZE)
        single_word_mask = (
            pc.match_substring_regex(batch, _SINGLE_WORD_PATTERN)
            .to_numpy(False)
            .tolist()
        )
        id_lists = list(
            map(encode_word, batch.cast(pa.binary()).to_numpy(False), single_word_mask)
        )
        encoded.append(pa.array(id_lists, ID_LIST_TYPE))
    return pa.concat_arrays(encoded)


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, cache: dict) -> pa.ListArray:
    """Encode non-null texts to token ids.

    `cache` starts empty and is updated in place with up to `WORD_CACHE_BYTES` of encoded words.
    """
    words, word_counts = _split_texts(texts)
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary
    cached_words = cache.get("words", pa.array([], pa.string()))
    cached_ids = cache.get("ids", pa.array([], ID_LIST_TYPE))

    matches = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(distinct_words), -1)
    cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    new_words = distinct_words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
    ids = pa.concat_arrays([cached_ids, encode_words(tokenizer, new_words)])
    if cached_words.nbytes + new_words.nbytes + ids.nbytes <= WORD_CACHE_BYTES:
        cache.update(words=pa.concat_arrays([cached_words, new_words]), ids=ids)
    return gather_lists(ids.take(cache_indices), dict_encoded.indices, word_counts)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-tokenizer boundaries; return the parts and the count per text.

    Texts are split between a letter and punctuation, before the last whitespace character ahead
    of a word, and after that character unless it is a space.
    """
    text_bytes = texts.cast(pa.binary()).to_pylist()
    joined = b"".join(text_bytes)
    text_offsets = lengths_to_offsets([len(text) for text in text_bytes])
    data = np.frombuffer(joined, np.uint8)
    candidates = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    candidate_bytes = data[candidates]
    precedes_word = _SPACES.take(candidate_bytes) & _WORD_START_BYTES.take(
        data[1:][candidates]
    )
    punctuation_offsets = candidates[_PUNCTUATION.take(candidate_bytes)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = precedes_word
    is_boundary[candidates[precedes_word & (candidate_bytes != ord(" "))] + 1] = True
    is_boundary[punctuation_offsets] = _LETTERS.take(data[punctuation_offsets - 1])
    # Don't split at a text's last byte: the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, joined))
    )
    return parts, np.diff(np.searchsorted(offsets, text_offsets))
