"""Convert texts to token ids with a ``tokenizers`` file, encoding each distinct word only once.

A byte-level tokenizer first splits text with a fixed regex, and no token spans a split. Most split points
can be detected from two adjacent bytes. Texts are split into segments at those points, and only uncached
segments are encoded by the library. All other tokenizer types receive unsplit texts.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from resettle.llm.arrays import sizes_to_offsets, ragged_range, iter_bounded_slices
from resettle.llm.text import byte_class, raw_bytes

# Approximate size limit of each worker's segment cache. Frequent segments tend to be cached first.
_MEMORY_BYTES = 64 << 20

# Input size per tokenizer call. The library needs on the order of a hundred times this much memory.
_BYTES_PER_CALL = 16 << 10

_LETTERS = string.ascii_letters.encode()

# Possible first bytes of a UTF-8 whitespace character, plus the other ASCII control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Caching encoder that matches the library's token ids, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._may_cut = _is_plain_byte_level(config)
        self._added = [token["content"] for token in config.get("added_tokens", [])]
        self._known = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null text is treated as empty."""
        data, offsets = raw_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )

        # Put cached segments first so that their dictionary indices stay stable.
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._learn(dict_encoded.dictionary[n_cached:])
        self._known, indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[n_cached:],
        )

        starts = self._bounds[indices]
        sizes = self._bounds[indices + 1] - starts
        ids = self._ids[ragged_range(starts, sizes)]
        self._forget()
        return ids, np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(split_offsets, offsets)]
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of text boundaries and of guaranteed pre-tokenizer split points."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data):
            is_letter = byte_class(_LETTERS)(data)
            next_is_nonspace = byte_class(_WHITESPACE_LEAD_BYTES, negated=True)(
                data[1:]
            )
            # Do not look ahead from one text's trailing whitespace into the next text.
            is_boundary[offsets] = True
            next_is_nonspace = next_is_nonspace & ~is_boundary[1:-1]
            # Letter runs end at an ASCII non-letter. A word keeps one leading space; a leading newline is split off.
            is_lone_newline = (data[:-1] == 0x0A) & next_is_nonspace
            is_boundary[1:-1] = (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | is_lone_newline
            )
            is_boundary[:-2] |= (data[:-1] == 0x20) & next_is_nonspace | is_lone_newline
            for added_token in self._added:
                for text_index in pc.indices_nonzero(
                    pc.match_substring_regex(texts, rf"\Q{added_token}\E")
                ).to_pylist():
                    is_boundary[offsets[text_index] : offsets[text_index + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, segments: pa.Array) -> None:
        ids, sizes = [self._ids], [np.diff(self._bounds)]
        for batch_slice in iter_bounded_slices(
            pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL
        ):
            texts = [
                segment.decode(errors="replace")
                for segment in segments[batch_slice].to_numpy(zero_copy_only=False)
            ]
            encoded = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(texts))
            )
        self._ids, self._bounds = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )

    def _forget(self) -> None:
        while (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMORY_BYTES
        ):
            n_retained = len(self._known) * 3 // 4
            self._known, self._bounds = (
                self._known[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits on the byte-level regex with no preprocessing or dropout."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )
