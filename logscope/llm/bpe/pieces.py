r"""Vectorized pre-tokenization: split texts into pieces that byte-level BPE encodes separately.

Equivalent regex: 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
UNKNOWN, LETTER, NUMBER, OTHER, WHITE = range(5)

_class_of_code_point = np.full(sys.maxunicode + 1, UNKNOWN, dtype=np.uint8)


def find_piece_boundaries(content: np.ndarray, text_edges: np.ndarray) -> np.ndarray:
    """Return a mask of piece boundaries in UTF-8 bytes, given the texts' start and end offsets."""
    is_text_edge = np.zeros(len(content) + 1, dtype=bool)
    is_text_edge[text_edges] = True
    is_char_start = np.append(content & 0xC0 != 0x80, True)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    is_boundary = np.zeros_like(is_text_edge)
    is_boundary[is_char_start] = _find_character_boundaries(
        code_points, is_text_edge[is_char_start]
    )
    _split_contractions(content, is_text_edge, is_boundary)
    return is_boundary


def _find_character_boundaries(
    code_points: np.ndarray, is_text_edge: np.ndarray
) -> np.ndarray:
    classes = _classes(code_points)
    is_last_whitespace = (
        (classes[:-1] == WHITE) & (classes[1:] != WHITE) & ~is_text_edge[1:-1]
    )
    is_boundary = is_text_edge.copy()
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & (code_points[:-1] != ord(" "))
    return is_boundary


def _split_contractions(
    content: np.ndarray, is_text_edge: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((content == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_edge[matches + offset]]
            matches = matches[content[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True


def _classes(code_points: np.ndarray) -> np.ndarray:
    classes = _class_of_code_point.take(code_points)
    uncached = np.flatnonzero(classes == UNKNOWN)
    for code_point in np.unique(code_points[uncached]).tolist():
        _class_of_code_point[code_point] = _classify_character(chr(code_point))
    classes[uncached] = _class_of_code_point[code_points[uncached]]
    return classes


def _classify_character(character: str) -> int:
    """Classify with the tokenizers library, since Unicode versions differ on new characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return WHITE
