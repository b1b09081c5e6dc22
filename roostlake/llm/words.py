"""Words of texts as bytes, lower-cased in ASCII and read in blocks."""

from collections.abc import Iterator

#: Digits, letters and all characters beyond ASCII belong to words; everything else parts them.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
#: Bytes of text whose words are held at once.
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes | None, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists that cover about ``size`` bytes each."""
    plain = (text or b"").translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + size)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
