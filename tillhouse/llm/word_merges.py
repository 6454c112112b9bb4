"""Vectorized byte-level BPE encoding, with end-of-word suffixes, for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.batches import to_list_array

ID_TYPE = np.dtype("<u4")


class BpeMerges:
    """BPE encoder for the ``model`` of a ``tokenizers`` file; unsupported models raise KeyError."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = _byte_level_alphabet()
        self._inner = np.array([vocab[char] for char in alphabet])
        self._final = np.array([vocab[f"{char}{suffix}"] for char in alphabet])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words as packed token IDs. Each must be a single normalized pre-token or empty.

        Words with the same symbol count are batched as rows of a matrix. Each iteration merges the
        highest-priority pair in every row, then moves those rows to the batch one symbol shorter.
        """
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        counts = lengths.copy()
        joined = pc.binary_join(to_list_array(words, [0, len(words)]), "")[
            0
        ].as_buffer()
        data = np.frombuffer(joined, np.uint8)
        last_byte_idx = (starts + lengths - 1)[lengths > 0]
        symbols = self._inner[data]
        symbols[last_byte_idx] = self._final[data[last_byte_idx]]

        word_idx = pending = np.zeros(0, np.int64)
        for length in range(lengths.max(initial=0), 1, -1):
            new_word_idx = np.flatnonzero(lengths == length)
            col_idx = np.arange(length)
            word_idx = np.concatenate([word_idx, new_word_idx])
            matrix = np.vstack(
                [
                    pending.reshape(-1, length),
                    symbols[starts[new_word_idx, None] + col_idx],
                ]
            )
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # View ranks as unsigned so that -1 (no merge rule for the pair) sorts last.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            row_idx = np.arange(len(word_idx))
            done = ranks[row_idx, merge_pos] < 0
            symbols[starts[word_idx[done], None] + col_idx], counts[word_idx[done]] = (
                matrix[done],
                length,
            )
            matrix[row_idx, merge_pos] = self._merged[ranks[row_idx, merge_pos]]
            word_idx = word_idx[~done]
            pending = matrix[~done[:, None] & (col_idx != merge_pos[:, None] + 1)]
        symbols[starts[word_idx]], counts[word_idx] = pending, 1

        token_ids = symbols[concat_ranges(starts, counts)].astype(ID_TYPE)
        offsets = lengths_to_offsets(counts * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise one from U+0100 up."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]
