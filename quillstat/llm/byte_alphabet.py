"""The printable alphabet in which byte-level vocabularies spell their tokens."""

from __future__ import annotations

from functools import cache


@cache
def byte_letters() -> tuple[str, ...]:
    """Letter of each byte value: printable Latin-1 bytes stand for themselves, the rest follow from U+0100 on."""
    letters, spare = [], 256
    for value in range(256):
        if 33 <= value <= 126 or 161 <= value <= 255 and value != 173:
            letters.append(chr(value))
        else:
            letters.append(chr(spare))
            spare += 1
    return tuple(letters)


@cache
def letter_bytes() -> dict[str, int]:
    return {letter: value for value, letter in enumerate(byte_letters())}
