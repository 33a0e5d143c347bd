"""Plain words of a text, as the passage and licence scans compare them."""

from __future__ import annotations

# Bytes to bytes: ASCII letters in lower case, digits and all bytes beyond ASCII as they
# are, anything else a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def plain_words(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    # Split as bytes: str.split() would also cut at white space beyond ASCII.
    joined = b" ".join((text or "").encode("utf-8", "replace").translate(_PLAIN).split()).decode("utf-8")
    return joined.split(" ") if joined else []
