"""Tokenise texts by splitting them into segments and caching each segment's token ids.

A text can be split at any boundary that no token spans, and its token ids are then the concatenated
ids of its segments. Segments are mostly words, so nearly all of them are cache hits.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from rowsieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    to_object_array,
)

IDS = pa.list_(pa.int32())
REMEMBERED_BYTES = 8 * 2**20
# Patterns to match and split short Latin-script words, which all Unicode versions treat the same.
PLAIN_WORD = "^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]{1,64}[.,]?$"
WORD_PARTS = r" ?\p{L}+|[\n.,]"

_HIDDEN_BYTES = dict(
    enumerate((n for n in range(256) if n == 32 or not chr(n).isprintable()), 256)
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, so executors don't need a copy.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encodes an array of texts as an array of token id lists. Null texts are treated as empty.

    ``can_split[a, b]`` is true if a text may be split between bytes ``a`` and ``b``. ``encode`` is
    called with a binary array of the uncached segments. The segment cache is bounded in size.
    """

    def __init__(
        self, can_split: np.ndarray, encode: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._cuts = can_split.ravel()
        self._encode = encode
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], IDS)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_lists(self._look_up(binary_array(data, boundaries)))
        return list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, segments: pa.Array) -> pa.Array:
        num_cached = len(self._segments)
        dict_encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        self._segments = dict_encoded.dictionary
        if len(self._segments) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._segments[num_cached:])]
            )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        if self._segments.nbytes > REMEMBERED_BYTES:
            self._forget()
        return ids

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent segments tend to be seen first."""
        _, offsets = flatten_bytes(self._segments)
        num_retained = int(np.searchsorted(offsets, REMEMBERED_BYTES // 3, "right")) - 1
        self._segments, self._ids = (
            self._segments[:num_retained],
            self._ids[:num_retained],
        )


def load_byte_level_encoder(path: str) -> SegmentEncoder:
    """Load a byte-level BPE encoder that matches ``tokenizers`` with no special tokens added."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if not is_plain or pre_tokenizer.add_prefix_space or not pre_tokenizer.use_regex:
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # The pre-tokenizer regex ends a word before whitespace, and between letters, digits and
    # punctuation, except that an apostrophe may start a contraction.
    space_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(sorted({*range(256)} - space_bytes), [*string.whitespace.encode()])
    ] = True
    for before, after in permutations(
        [string.ascii_letters, string.digits, string.punctuation], 2
    ):
        can_split[np.ix_([*before.replace("'", "").encode()], [*after.encode()])] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            can_split[pair] = False
    return SegmentEncoder(
        can_split,
        partial(_encode_segments, tokenizer, _build_tiktoken_encoding(tokenizer)),
    )


def token_bytes(spelling: str) -> bytes:
    """Decode a byte-level BPE token string to its raw bytes.

    Visible Latin-1 bytes represent themselves; the others are mapped to code points from U+0100 up.
    """
    return spelling.translate(_HIDDEN_BYTES).encode("latin-1")


def _build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, which is six times faster on a single word.

    ``tiktoken`` ranks merges by the resulting token id. This is equivalent if ids follow the merge
    order and every token encodes back to itself. Return None for incompatible tokenizers.
    """
    vocabulary = tokenizer.get_vocab()
    merged_tokens = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    is_ordered = all(vocabulary[a] < vocabulary[b] for a, b in pairwise(merged_tokens))
    if not is_ordered or any(
        len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens
    ):
        return None
    if any(
        re.match(PLAIN_WORD, t.content)
        for t in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    tokens = (*pre_tokenizers.ByteLevel.alphabet(), *merged_tokens)
    ranks = {token_bytes(token): vocabulary[token] for token in tokens}
    return tiktoken.Encoding(
        "words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={}
    )


def _encode_segments(
    tokenizer: Tokenizer, merger: tiktoken.Encoding | None, segments: pa.Array
) -> pa.Array:
    texts = segments.cast(pa.large_string())
    fast_path_mask = to_object_array(pc.match_substring_regex(texts, PLAIN_WORD)) & (
        merger is not None
    )
    encode = partial(tokenizer.encode, add_special_tokens=False)
    ids = (
        merger.encode_ordinary(text) if use_fast_path else encode(text).ids
        for text, use_fast_path in zip(to_object_array(texts), fast_path_mask.tolist())
    )
    return pa.array(ids, IDS, size=len(texts))
