"""BPE pre-tokenization: split texts into pattern matches (pre-tokens) that are encoded independently."""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from fitmill.llm.columns import binary_array, bytes_and_offsets

# The standard byte-level BPE split pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits assigned after Unicode 16. tiktoken classifies them as other symbols, so this encoder
# must do the same, even though newer releases of ``regex`` recognise them.
LATER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_LATER_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), LATER_CODE_POINTS
)
# Check a single range first to skip Latin, Greek and Cyrillic text quickly.
_LATER_CHARACTER = re.compile(
    f"[{_LATER_CLASS[0]}-{_LATER_CLASS[-1]}](?<=[{_LATER_CLASS}])"
)
NONCHARACTER = "\uffff"
# The character classes and contractions of ``SPLIT_PATTERN``.
SIGN, LETTER, DIGIT, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}+", DIGIT: r"\p{N}+", SPACE: r"\s+"}
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# A whitespace run always starts a new pre-token, and earlier pre-tokens do not depend on the text after that point.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)\s")


def pretokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.LargeListArray:
    """Split each text into UTF-8 pre-tokens using Unicode 16 character classes. Texts must not be null.

    Match boundaries of the default pattern depend on only a few adjacent characters, so they are found in one
    vectorized pass. Any other pattern is matched one text at a time.
    """
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [matches(text, pattern) for text in texts.to_pylist()],
            pa.large_list(pa.large_binary()),
        )
    data, offsets = bytes_and_offsets(texts)
    character_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    starts = character_offsets[
        _find_pretoken_starts(code_points, np.searchsorted(character_offsets, offsets))
    ]
    pretokens = binary_array(data, np.append(starts, len(data)))
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), pretokens)


def chunk_text(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of about ``chunk_size`` characters, splitting only where ``SPLIT_PATTERN`` matches are unaffected."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def matches(text: str, pattern: str) -> list[str]:
    """Return all matches of an arbitrary pattern in a single text."""
    if text.isascii() or not _LATER_CHARACTER.search(text):
        return regex.findall(pattern, text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(pattern, _mask_newer_characters(text))
    ]


def _mask_newer_characters(text: str) -> str:
    return _LATER_CHARACTER.sub(NONCHARACTER, text)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_characters = _mask_newer_characters(
        str(np.arange(0x110000, dtype="<u4"), "utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_characters), SIGN, np.uint8)
    for character_class, pattern in CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_characters):
            classes[match.start() : match.end()] = character_class
    return classes


def _find_pretoken_starts(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offsets of the ``SPLIT_PATTERN`` matches in concatenated texts."""
    classes = _character_classes().take(code_points)
    is_whitespace = classes == SPACE
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True

    # A pre-token is a run of one character class, with an optional leading ASCII space.
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # The last character of a whitespace run starts a new pre-token, unless it ends the text.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            candidates = candidates[~is_text_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_start[candidates + 1], is_start[candidates + len(contraction)] = False, True
    return np.flatnonzero(is_start[:-1])
