"""The split into words that comes before byte-level BPE. No merge crosses these words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fillbook.llm.words import (
    ASCII_SPACE,
    TokenizedTexts,
    split_at_offsets,
    is_in_byte_set,
    list_array,
    get_text_buffers,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = ASCII_SPACE + b"\xc2\xe1\xe2\xe3"


def split_pretokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into pre-tokens matching :data:`SPLIT_PATTERN`.

    Most boundaries can be detected from two bytes: a space followed by non-whitespace, or an ASCII
    letter followed by an ASCII non-letter. Texts are split at those boundaries first, so the full
    pattern runs only once per distinct chunk and skips plain words.
    """
    data, text_offsets = get_text_buffers(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    follows_space = np.append(False, data == ord(" "))
    follows_space[text_offsets] = False
    after_space_offsets = np.flatnonzero(follows_space)
    is_boundary[
        after_space_offsets[
            ~is_in_byte_set(data[after_space_offsets], _WHITESPACE_LEAD_BYTES)
        ]
        - 1
    ] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary[:-1])
    chunks = split_at_offsets(
        data, chunk_offsets, np.searchsorted(chunk_offsets, text_offsets)
    )

    is_word = np.asarray(pc.match_substring_regex(chunks.vocabulary, r"^ ?\pL+$"))
    word_matches = list_array(
        np.arange(is_word.sum() + 1), chunks.vocabulary.filter(is_word)
    )
    regex_matches = _match_all(chunks.vocabulary.filter(~is_word).to_pylist())
    indices = (
        np.where(is_word, np.cumsum(is_word), len(word_matches) + np.cumsum(~is_word))
        - 1
    )
    matches = pa.concat_arrays([word_matches, regex_matches]).take(indices)

    encoded = matches.values.dictionary_encode()
    codes = chunks.expand(list_array(matches.offsets, encoded.indices))
    return TokenizedTexts(
        codes.offsets.to_numpy(), codes.values.to_numpy(), encoded.dictionary
    )


def _match_all(chunks: list[str]) -> pa.ListArray:
    find_all = regex.compile(SPLIT_PATTERN).findall
    # Regex engines disagree on which recently added Unicode characters are letters. For those, fall
    # back to the tokenizers engine, which is slower but authoritative.
    fallback_splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    offsets, matches = [0], []
    for chunk in chunks:
        if (
            chunk.isascii()
            or chunk.isprintable()
            or "Cn" not in map(unicodedata.category, chunk)
        ):
            matches += find_all(chunk)
        else:
            matches += [match for match, _ in fallback_splitter.pre_tokenize_str(chunk)]
        offsets.append(len(matches))
    return list_array(np.array(offsets), pa.array(matches, pa.string()))
