"""Words of a text as bytes: fast splitting with exact, locale-free rules."""

from __future__ import annotations

# Lower-case A-Z and leave every other byte, so that other scripts keep their case.
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# Lower-case A-Z, keep digits, letters and all bytes of other scripts; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else
                   c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of anything but white space (blank, tab to carriage return)."""
    return encoded(text).translate(LOWER_ASCII).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and characters beyond ASCII."""
    return encoded(text).translate(WORD_BYTES).split() if text else []
