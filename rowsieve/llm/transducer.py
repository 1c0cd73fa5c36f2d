"""A BPE tokenizer with an end-of-word suffix, compiled into a token-counting transducer.

The transducer is deterministic and reads one character at a time. Its state is the current word's
character class and the pending suffix whose tokens could still change. Each transition emits the
number of tokens it finalises. Lower-casing, pre-tokenisation and BPE merges are all compiled into
the transitions.

The state space is finite, because merges have bounded lookback, but far too large to enumerate. As
in a lazy DFA, transitions are compiled on first use and the cache is cleared when it is full.
"""

import json
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

from tokenizers import Tokenizer, normalizers

from rowsieve.llm.segments import token_bytes

MAX_TRANSITIONS = 600_000

# The pre-tokenizer regex that the states implement, exactly as it appears in tokenizer files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Classes of characters and partial words. A state's name is its class plus its pending bytes.
SPACE = b" "
LETTER = b"a"
DIGIT = b"0"
OTHER = b"!"
APOSTROPHE = b"'"
START = SPACE
# Sentinels for a word's last byte and for a special token. Neither occurs in valid UTF-8.
WORD_END, SPECIAL = b"\xff", "\ud800"


class State(dict):
    """Lazy transition table mapping a character to (next state, emitted token count)."""

    __slots__ = ("name", "_compile")

    def __init__(
        self, name: bytes, compile_transition: Callable[[bytes, str], tuple]
    ) -> None:
        self.name = name
        self._compile = compile_transition

    def __missing__(self, character: str) -> tuple["State", int]:
        transition = self[character] = self._compile(self.name, character)
        return transition


class BpeTokenCounter:
    """Token counter matching the ``tokenizers`` library for BPE with an end-of-word suffix.

    ``lookback`` is the maximum number of pending bytes in a state.
    """

    def __init__(self, path: str) -> None:
        source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix or json.dumps(SPLIT_PATTERN) not in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError(
                f"{path} isn't a word-end BPE tokenizer with the known split pattern"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

        merges = _read_merges(spec["model"]["merges"], suffix)
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [(left + right).removesuffix(WORD_END) for left, right in merges]
        self._token_starts = {
            token[:n] for token in tokens for n in range(2, len(token) + 1)
        }
        self._longest = max(map(len, tokens), default=1)
        self.lookback = _compute_max_lookback(merges) + 2 * self._longest
        self._characters: dict[str, list[tuple[bytes, bytes]]] = {}
        self._states: dict[bytes, State] = {}
        self._tokenized: dict[tuple[bytes, bool], bytes] = {}
        self._compiled = 0

    def prepare(self, text: str) -> str:
        """Normalise to NFC, replace special tokens with a sentinel and append a trailing space."""
        to_nfc = normalizers.NFC().normalize_str
        parts = (
            part if unicodedata.is_normalized("NFC", part) else to_nfc(part)
            for part in self._specials.split(text)
        )
        return SPECIAL.join(parts) + " "

    def run(self, entry: bytes, text: str) -> tuple[bytes, int]:
        """Read ``text`` from the ``entry`` state and return the exit state and token count."""
        state, total = self._state(entry), 0
        for character in text:
            state, emitted = state[character]
            total += emitted
        return state.name, total

    def possible_states(self, context: str) -> set[bytes]:
        """Return a superset of the states reachable after any text ending in ``context``.

        ``context`` is the last ``lookback`` characters. The actual state's pending suffix starts
        within it, so try every byte offset. Wrong candidates converge quickly, keeping the set
        small.
        """
        states = {START}
        for character in context.rpartition(" ")[2]:
            states = {
                self.run(state, character)[0]
                for state in {*states, START, LETTER, OTHER}
            }
            if not character.isascii():
                normalized = b"".join(data for _, data in self._fold(character))
                suffixes = (normalized[n:] for n in range(1, len(normalized)))
                states.update(
                    kind + suffix for suffix in suffixes for kind in (LETTER, OTHER)
                )
        return states

    def state_map(
        self, entry_states: Iterable[bytes], text: str
    ) -> list[tuple[bytes, bytes, int]]:
        """Return (entry, exit, token count) per entry state, merging runs that converge."""
        results = [(entry, entry, 0) for entry in sorted(entry_states)]
        start = 0
        while start < len(text):
            active_states = {state for _, state, _ in results}
            stop = len(text) if len(active_states) == 1 else 2 * start + self._longest
            runs = {state: self.run(state, text[start:stop]) for state in active_states}
            results = [
                (entry, runs[state][0], n + runs[state][1])
                for entry, state, n in results
            ]
            start = stop
        return results

    def _state(self, name: bytes) -> State:
        state = self._states.get(name)
        if state is None:
            state = self._states[name] = State(name, self._compile)
        return state

    def _compile(self, name: bytes, character: str) -> tuple[State, int]:
        self._compiled += 1
        if self._compiled % MAX_TRANSITIONS == 0:
            for cache in (*self._states.values(), self._states, self._tokenized):
                cache.clear()
        kind, pending, total = name[:1], name[1:], 0
        for char_kind, data in self._fold(character):
            kind, pending, emitted = self._step(kind, pending, char_kind, data)
            total += emitted
        return self._state(kind + pending), total

    def _step(
        self, kind: bytes, pending: bytes, char_kind: bytes, data: bytes
    ) -> tuple[bytes, bytes, int]:
        """Consume one normalised character and return (class, pending bytes, token count)."""
        count = 0
        if kind == APOSTROPHE:
            if pending + data in CONTRACTIONS:
                return SPACE, b"", len(self._token_lengths(pending + data, True))
            if any(
                contraction.startswith(pending + data) for contraction in CONTRACTIONS
            ):
                return APOSTROPHE, pending + data, 0
            kind, pending, count = (
                (OTHER, pending, 0) if len(pending) == 1 else (LETTER, pending[1:], 1)
            )
        if char_kind != kind:
            count += len(self._token_lengths(pending, True))
            pending = b""
            if data == b"'":
                return APOSTROPHE, data, count
        if char_kind == SPACE:
            return SPACE, b"", count
        if char_kind == DIGIT:
            return SPACE, b"", count + len(self._token_lengths(data, True))
        stable_lengths = self._settled(pending + data)
        return (
            char_kind,
            (pending + data)[sum(stable_lengths) :],
            count + len(stable_lengths),
        )

    def _settled(self, pending: bytes) -> bytes:
        """Return the lengths of the leading tokens that no continuation of the word can change.

        Whichever token covers the last byte, the bytes before it are tokenised independently.
        """
        last = len(pending) - 1
        candidate_starts = range(max(0, len(pending) - self._longest), last)
        starts = [
            start for start in candidate_starts if pending[start:] in self._token_starts
        ]
        if starts[:1] == [0]:
            return b""
        return commonprefix(
            [self._token_lengths(pending[:n], False) for n in (*starts, last)]
        )

    def _token_lengths(self, data: bytes, ends_word: bool) -> bytes:
        """Return token lengths after applying merges in rank order, leftmost first on ties."""
        lengths = self._tokenized.get((data, ends_word))
        if lengths is None:
            parts = [data[n : n + 1] for n in range(len(data))]
            if ends_word and parts:
                parts[-1] += WORD_END
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in pairwise(parts)
            ]:
                if (min_rank := min(ranks)) == math.inf:
                    break
                n = ranks.index(min_rank)
                parts[n : n + 2] = [parts[n] + parts[n + 1]]
            lengths = self._tokenized[data, ends_word] = bytes(map(len, parts))
        return lengths

    def _fold(self, character: str) -> list[tuple[bytes, bytes]]:
        """Normalise a character into (class, bytes) pairs using the library's Unicode tables."""
        if character == SPECIAL:
            return [(DIGIT, b"0")]
        if character not in self._characters:
            normalized = self._normalizer.normalize_str(character)
            self._characters[character] = [
                (self._kind(part), part.encode()) for part in normalized
            ]
        return self._characters[character]

    def _kind(self, character: str) -> bytes:
        def count_words(text: str) -> int:
            return len(self._splitter.pre_tokenize_str(text))

        doubled_word_count = count_words(2 * character)
        if doubled_word_count != 1:
            return DIGIT if doubled_word_count else SPACE
        return LETTER if count_words(f"a{character}") == 1 else OTHER


def _read_merges(merges: list, suffix: str) -> list[tuple[bytes, bytes]]:
    def parse_token(text: str) -> bytes:
        data = token_bytes(text.removesuffix(suffix))
        return data + WORD_END if text.endswith(suffix) else data

    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [(parse_token(left), parse_token(right)) for left, right in pairs]


def _compute_max_lookback(merges: list[tuple[bytes, bytes]]) -> int:
    """Return how many bytes back a change at the end of a word can affect its tokens.

    Applying or skipping a merge propagates the change to its left token, and only a later merge can
    propagate it further, so the lookback is the longest path through the merges in rank order.
    """
    lookback: dict[bytes, int] = defaultdict(int)
    for left, right in reversed(merges):
        merged_lookback = lookback[left + right]
        lookback[right] = max(
            lookback[right], len(left) + max(lookback[left], merged_lookback)
        )
        lookback[left] = max(lookback[left], merged_lookback)
    return max(lookback.values(), default=0)
