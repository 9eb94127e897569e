"""How byte-level vocabularies write bytes as letters."""

from __future__ import annotations

# Bytes that stand for themselves; the others get the letters from 256 on, in order.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTED)}


def byte_letters(raw: bytes) -> str:
    """A pre-token's bytes as the vocabulary's merge rules take them."""
    return raw.decode("latin-1").translate(LETTERS)
