"""Vectorized byte-level BPE pre-tokenization: find word boundaries in a batch of UTF-8 texts.

A word is a run of letters, of digits or of other symbols, with an optional leading space; an
English contraction such as ``'ll``; or any remaining whitespace.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_CACHE: dict[int, int] = {}


def _classify_code_point(code_point: int) -> int:
    # Unicode versions disagree on what counts as a letter, so probe the tokenizer itself.
    if code_point not in _CHAR_CLASS_CACHE:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
        matches = (
            char_class
            for char_class, probe in probes.items()
            if len(split(probe + chr(code_point))) == 1
        )
        _CHAR_CLASS_CACHE[code_point] = next(matches, _BLANK)
    return _CHAR_CLASS_CACHE[code_point]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = bytes(
        _classify_code_point(code_point) for code_point in range(0x80)
    ).ljust(0x100)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(code_points)
    unicode_table = np.zeros(distinct.max(initial=0) + 1, np.uint8)
    unicode_table[distinct] = [
        _classify_code_point(code_point) for code_point in distinct.tolist()
    ]
    char_classes[non_ascii] = unicode_table[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a word-start mask over the bytes plus the end position. ``offsets`` delimit texts."""
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_start = is_text_boundary.copy()
    class_changes = char_classes[:-1] != char_classes[1:]
    is_word_start[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # Split off the last whitespace character before a word. It may be up to three bytes long.
    last_whitespace = np.flatnonzero(
        class_changes & (char_classes[:-1] == _BLANK) & ~is_text_boundary[1:-1]
    )
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
