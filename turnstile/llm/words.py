"""Words of letters and digits, for operators that look words up in a text."""

from __future__ import annotations

# Every ASCII character but letters and digits separates words; A-Z is lower-cased, other characters stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def spaced(text: str | None) -> bytes:
    """The words of ``text`` in UTF-8, with one blank or more between them and at both ends."""
    return b" " + (text or "").encode("utf-8", "replace").translate(_PLAIN) + b" "
