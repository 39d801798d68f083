"""Tokenization of a batch of texts into model inputs: distinct words, their characters, and windows of words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import concat_ranges

WINDOW, STRIDE = 64, 52
# Longer tokens, as in scripts written without spaces, are split into several words.
MAX_WORD_LENGTH = 32
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
NON_ASCII_PUNCTUATION = "¡¿«»‹›„“”‚‘’–—…·•\xa0"


class TokenizedTexts:
    """A tokenized batch of texts. Words are dictionary-encoded, so each distinct word's characters are stored once.

    `windows` has one row of indices into `words` per window. The windows of text i start at `first_windows[i]`,
    and the last one is aligned with the end of the text. Texts shorter than a window are padded with the index -1.
    """

    def __init__(self, texts: list[bytes]):
        normalized = pa.array(
            [text.translate(ASCII_NORMALIZATION_TABLE).strip() for text in texts],
            pa.binary(),
        )
        self.has_words = pc.binary_length(normalized).to_numpy() > 0
        tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
        if pc.max(pc.binary_length(tokens.flatten())).as_py() > MAX_WORD_LENGTH:
            spaced = pc.replace_substring_regex(
                normalized.view(pa.string()), f"[^ ]{{{MAX_WORD_LENGTH}}}", r"\0 "
            )
            tokens = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(spaced))
        encoded = tokens.flatten().dictionary_encode()
        self.words = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), NON_ASCII_PUNCTUATION
        )
        self.sequence = encoded.indices.to_numpy()
        self.bounds = tokens.offsets.to_numpy()

        max_offsets = np.maximum(np.diff(self.bounds) - WINDOW, 0)
        counts = -(-max_offsets // STRIDE) + 1
        self.window_counts = counts
        self.first_windows = np.cumsum(counts) - counts
        text_ids = np.repeat(np.arange(len(texts)), counts)
        starts = self.bounds[text_ids] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * STRIDE, max_offsets[text_ids]
        )
        positions = starts.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
        in_bounds = positions < self.bounds[text_ids + 1, None]
        self.windows = np.where(
            in_bounds, self.sequence.take(positions, mode="clip"), -1
        )

        # Store the words in one contiguous UTF-8 buffer, each followed by a space.
        terminated_words = pc.binary_join_element_wise(self.words, " ", "")
        self.lengths = pc.binary_length(terminated_words).to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.characters = np.frombuffer(terminated_words.buffers()[2], np.uint8)

    def text_counts(self) -> np.ndarray:
        """Return each word's document frequency: the number of texts that contain it."""
        counts = np.zeros(len(self.words), int)
        for word_ids in np.split(self.sequence, self.bounds[1:-1]):
            counts[word_ids] += 1
        return counts
