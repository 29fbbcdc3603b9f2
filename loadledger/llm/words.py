"""Split text into words on ASCII whitespace: the space and the control characters from tab to carriage return."""

import numpy as np
import pyarrow as pa

from loadledger.llm.arrays import ODD_MULTIPLIER, hash_spans, mix64, get_text_buffers

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """Word spans over the concatenated bytes of a batch of texts. `offsets` delimits each text's words."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = get_text_buffers(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def window_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each sliding window of `ngram_size` word hashes."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        hashes = hashes * ODD_MULTIPLIER + word_hashes[shift : shift + count]
    return mix64(hashes)
