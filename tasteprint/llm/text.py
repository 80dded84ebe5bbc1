"""Words of whole texts, as the corpus operators split them.

Text is handled as UTF-8 bytes: every byte of a character beyond ASCII is 0x80
or above, so rules about ASCII characters can be applied to bytes directly.
"""

from __future__ import annotations

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: A-Z to lower case; ASCII punctuation, symbols and white space to spaces.
PLAIN = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def utf8(text: str | None) -> bytes:
    """The text's bytes; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def plain_words(text: str | None) -> list[bytes]:
    """Words for matching: A-Z in lower case, split at ASCII punctuation, symbols and white space."""
    return utf8(text).translate(PLAIN).split()


def spaced_words(data: bytes) -> list[bytes]:
    """What stands between ASCII white space (space, tab, line ends, vertical tab, form feed)."""
    return data.split()
