"""Build the pre-tokenization regex from tiktoken's Unicode character classes.

Regex engines implement different Unicode versions and disagree on thousands of recently added
letters and digits. The classes are therefore extracted from tiktoken's engine as explicit ranges.
"""

import re

import numpy as np
import tiktoken

# The pattern used to build the rank files, with placeholders for the character classes.
_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[{other}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHARACTER_CLASSES = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}

_BASIC_PLANE_END, _UNICODE_END = 0x10000, 0x110000


def pre_token_pattern() -> re.Pattern:
    """Compile a regex whose matches are the pre-tokens of a text and cover it without gaps.

    Python uses a bitmap lookup for the Basic Multilingual Plane (BMP) but scans other planes range
    by range, so the full classes are tried only when a pre-token reaches a non-BMP character.
    """
    all_code_points = np.r_[:0xD800, 0xE000:_UNICODE_END].astype("<u4")
    char_classes = {
        name: _filter_code_points(all_code_points, pattern)
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    char_classes["other"] = all_code_points[
        ~np.isin(all_code_points, np.concatenate(list(char_classes.values())))
    ]
    bmp_pattern, full_pattern = (
        _PATTERN.format(
            **{
                name: _format_regex_ranges(code_points[code_points < end])
                for name, code_points in char_classes.items()
            }
        )
        for end in (_BASIC_PLANE_END, _UNICODE_END)
    )
    return re.compile(rf"(?>{bmp_pattern})(?![\U00010000-\U0010ffff])|{full_pattern}")


def _filter_code_points(code_points: np.ndarray, pattern: str) -> np.ndarray:
    """Return the code points that match ``pattern`` in tiktoken's regex engine.

    This relies on an encoding without merges returning the raw bytes of its matches.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched_bytes = bytes(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    )
    return np.frombuffer(matched_bytes.decode().encode("utf-32-le"), "<u4")


def _format_regex_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
