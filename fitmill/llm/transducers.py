"""Finite-state transducers for byte-level BPE encoding (bytes to tokens) and decoding (tokens to text).

A token sequence is the BPE encoding of its bytes if and only if no merge crosses the boundary between
two adjacent tokens, which depends on those two tokens alone. A nondeterministic transducer can therefore
hypothesise token boundaries and validate each hypothesis against the previous token. Active hypotheses
differ only over a span of input bounded by the vocabulary (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so the subset construction yields a finite transducer. It is
far too large to precompute, so its arcs are built lazily.
"""

import marshal
import math
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.llm.columns import binary_array, bytes_and_offsets

# A candidate tokenisation: completed tokens that are not yet emitted, and the bytes of the partial token.
Hypothesis = tuple[tuple[int, ...], bytes]
# One merge step of a token: its rank, and the token's first and last part just before the merge.
Merge = tuple[float, bytes, bytes]

NO_MERGE_RANK = math.inf
# States are serialised, which takes a third of the memory. This marshal version has a unique encoding per value.
STATE_FORMAT = 2
START_STATE = marshal.dumps((((), b""),), STATE_FORMAT)
# The input alphabet is the 256 byte values plus an end-of-piece symbol.
END, SYMBOLS = 256, 257
# Number of longest pieces to encode individually, which bounds the vectorised steps needed for the rest.
SCALAR_READ_THRESHOLD = 32
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# UTF-8 lead bytes whose second byte has a narrower range than other continuation bytes.
SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
CONTINUATION_BYTES = range(0x80, 0xC0)
LEAD_BYTES = range(0xC2, 0xF5)


def compile_merges(token: bytes, ranks: Mapping[bytes, int]) -> list[Merge]:
    """Return the ordered merges that build a token from its bytes, or an empty list if it is unreachable."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    merges = []
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(left + right, NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == NO_MERGE_RANK:
            return []
        merges.append((rank, parts[0], parts[-1]))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [*merges, (NO_MERGE_RANK, token, token)]


def is_valid_token_pair(
    left: list[Merge], right: list[Merge], ranks: Mapping[bytes, int]
) -> bool:
    """Return whether two adjacent tokens are both fully built without any merge crossing their boundary."""
    left_idx = right_idx = 0
    while True:
        (left_rank, _, left_edge), (right_rank, right_edge, _) = (
            left[left_idx],
            right[right_idx],
        )
        boundary_rank = ranks.get(left_edge + right_edge, NO_MERGE_RANK)
        # Rank ties are broken in favour of the leftmost merge.
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return False
        if left_rank == right_rank == NO_MERGE_RANK:
            return True
        if left_rank <= right_rank:
            left_idx += 1
        else:
            right_idx += 1


class _ByteStringPool:
    """An append-only list of byte strings stored in one contiguous buffer."""

    def __init__(self):
        self.data = bytearray()
        self.offsets = array("q", [0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return bytes(self.data[self.offsets[index] : self.offsets[index + 1]])

    def append(self, value: bytes) -> None:
        self.data += value
        self.offsets.append(len(self.data))


class _KeyIndex:
    """An open-addressing hash table that assigns sequential IDs, starting at 0, to distinct keys.

    Workers retain the keys between tasks. A dict would use several times the memory, in small objects whose
    pages are rarely returned to the OS.
    """

    def __init__(self, keys: array | _ByteStringPool, hash_fn: Callable):
        self.keys = keys
        self.scatter = hash_fn
        self.slots = array("i", [-1]) * 256

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, key: int | bytes) -> int:
        """Return the ID of a key, assigning the next ID if the key is new."""
        slot = self._slot(key)
        key_id = self.slots[slot]
        if key_id < 0:
            key_id = self.slots[slot] = len(self.keys)
            self.keys.append(key)
            if 2 * key_id > len(self.slots):
                self.slots = array("i", [-1]) * (4 * len(self.slots))
                for existing_id in range(key_id + 1):
                    self.slots[self._slot(self.keys[existing_id])] = existing_id
        return key_id

    def _slot(self, key: int | bytes) -> int:
        slots, mask = self.slots, len(self.slots) - 1
        slot = self.scatter(key) & mask
        while slots[slot] >= 0 and self.keys[slots[slot]] != key:
            slot = (slot + 1) & mask
        return slot


def _fibonacci_hash(labels: int | np.ndarray) -> int | np.ndarray:
    """Compute the Fibonacci hash of a label or an array of labels."""
    return labels * 0x9E3779B1 >> 16


class BytesToTokens:
    """A deterministic BPE transducer whose state is the set of active hypotheses.

    Each arc consumes one byte and emits the token prefix common to all hypotheses. The cache of
    states and arcs is reset when it reaches ``most_arcs`` arcs, which bounds memory use without
    affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = 750_000):
        self.ranks = ranks
        self.most_arcs = most_arcs
        self.extendable = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self.merges: dict[int, list[Merge]] = {}
        self._start_afresh()

    def feed(self, state: int, symbols: Iterable[int]) -> tuple[int, list[int]]:
        """Consume symbols starting in ``state`` (initially 0) and return the new state and the emitted tokens."""
        tokens = []
        for symbol in symbols:
            if len(self.arcs) >= self.most_arcs:
                (state,) = self._forget_all_but([state])
            arc = self._arc(state * SYMBOLS + symbol)
            tokens += self.outputs[
                self.output_offsets[arc] : self.output_offsets[arc + 1]
            ]
            state = self.targets[arc]
        return state, tokens

    def finish(self, state: int) -> list[int]:
        """Return the tokens still pending at the end of the input."""
        return self.feed(state, [END])[1]

    def run(self, pieces: pa.Array) -> pa.LargeListArray:
        """Tokenise a batch of pieces, advancing them together by one byte per vectorised step."""
        data, offsets = bytes_and_offsets(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        by_length = np.argsort(np.diff(offsets))
        # A piece never has more tokens than bytes, so the output buffer can reuse the input offsets.
        tokens = np.full(len(symbols), -1, np.int32)
        for piece in by_length[-SCALAR_READ_THRESHOLD:]:
            _, emitted = self.feed(
                0, symbols[offsets[piece] : offsets[piece + 1]].tolist()
            )
            tokens[offsets[piece] : offsets[piece] + len(emitted)] = emitted

        read_pos = offsets[by_length[:-SCALAR_READ_THRESHOLD]]
        write_pos = read_pos.copy()
        states = np.zeros(len(read_pos), np.int64)
        while len(states):
            if len(self.arcs) >= self.most_arcs:
                states = np.array(self._forget_all_but(states.tolist()))
            current_symbols = symbols.take(read_pos)
            arcs = self._arcs(states * SYMBOLS + current_symbols)
            self._emit(arcs, tokens, write_pos)
            num_finished = np.count_nonzero(current_symbols == END)
            states = np.asarray(self.targets).take(arcs[num_finished:])
            read_pos = read_pos[num_finished:] + 1
            write_pos = write_pos[num_finished:]
        written = np.flatnonzero(tokens >= 0)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(written, offsets), tokens[written]
        )

    def _start_afresh(self) -> None:
        """Reset the cache to state 0 and arc 0, which ends an empty piece. Arc labels pack a state and a symbol."""
        self.states, self.arcs = _KeyIndex(_ByteStringPool(), hash), _KeyIndex(
            array("q"), _fibonacci_hash
        )
        self.states.number(START_STATE)
        self.arcs.number(END)
        self.targets, self.outputs, self.output_offsets = (
            array("q", [0]),
            array("i"),
            array("i", [0, 0]),
        )

    def _forget_all_but(self, states: list[int]) -> list[int]:
        """Reset the cache, retaining the given states, and return their new IDs."""
        retained_keys = [self.states.keys[state] for state in states]
        self._start_afresh()
        return list(map(self.states.number, retained_keys))

    def _arcs(self, labels: np.ndarray) -> np.ndarray:
        """Look up or create the arc for each label. Most are found on the first probe, without a Python call."""
        slots = np.asarray(self.arcs.slots)
        arcs = slots.take(_fibonacci_hash(labels) & (len(slots) - 1))
        misses = np.flatnonzero(np.asarray(self.arcs.keys).take(arcs) != labels)
        arcs[misses] = list(map(self._arc, labels[misses].tolist()))
        return arcs

    def _emit(
        self, arcs: np.ndarray, tokens: np.ndarray, write_pos: np.ndarray
    ) -> None:
        """Write each arc's output into ``tokens`` and advance ``write_pos`` in place."""
        outputs = np.asarray(self.outputs)
        offsets = np.asarray(self.output_offsets)
        starts = offsets.take(arcs)
        ends = offsets.take(arcs + 1)
        emitting = np.flatnonzero(starts < ends)
        while len(emitting):
            tokens[write_pos[emitting]] = outputs.take(starts[emitting])
            write_pos[emitting] += 1
            starts[emitting] += 1
            emitting = emitting[starts[emitting] < ends[emitting]]

    def _arc(self, label: int) -> int:
        arc = self.arcs.number(label)
        if arc == len(self.targets):
            target, emitted = self._determinise(*divmod(label, SYMBOLS))
            self.targets.append(target)
            self.outputs.extend(emitted)
            self.output_offsets.append(len(self.outputs))
        return arc

    def _determinise(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Compute the next state and emitted tokens for a symbol. A state's last hypothesis has no partial token."""
        active = marshal.loads(self.states.keys[state])
        if symbol == END:
            return 0, active[-1][0]
        next_byte = bytes([symbol])
        extended = [(pending, partial + next_byte) for pending, partial in active]
        completed = next(
            (*pending, self.ranks[partial])
            for pending, partial in extended
            if self._may_close(pending, partial)
        )
        hypotheses: list[Hypothesis] = [
            candidate for candidate in extended if candidate[1] in self.extendable
        ]
        prefix_len = len(completed)
        for pending, _ in hypotheses:
            while pending[:prefix_len] != completed[:prefix_len]:
                prefix_len -= 1
        next_state = (
            *((pending[prefix_len:], partial) for pending, partial in hypotheses),
            (completed[prefix_len:], b""),
        )
        return (
            self.states.number(marshal.dumps(next_state, STATE_FORMAT)),
            completed[:prefix_len],
        )

    def _may_close(self, pending: tuple[int, ...], partial: bytes) -> bool:
        token = self.ranks.get(partial)
        if token is None:
            return False
        if token not in self.merges:
            self.merges[token] = compile_merges(partial, self.ranks)
        merges = self.merges[token]
        return bool(merges) and (
            not pending
            or is_valid_token_pair(self.merges[pending[-1]], merges, self.ranks)
        )


@lru_cache(2**16)
def utf8_step(held: bytes, data: bytes) -> tuple[str, bytes]:
    """Incrementally decode UTF-8 ``data``, where ``held`` buffers the bytes of an incomplete character.

    Returns the decoded text and the new buffer. Each maximal ill-formed sequence produces one U+FFFD.
    """
    text = ""
    for byte in data:
        if held:
            expected = (
                SECOND_BYTES.get(held[0], CONTINUATION_BYTES)
                if len(held) == 1
                else CONTINUATION_BYTES
            )
            if byte in expected:
                held += bytes([byte])
                if len(held) == 2 + (held[0] >= 0xE0) + (held[0] >= 0xF0):
                    text, held = text + held.decode(), b""
                continue
            text, held = text + REPLACEMENT_CHAR, b""
        if byte in LEAD_BYTES:
            held = bytes([byte])
        else:
            text += chr(byte) if byte < 0x80 else REPLACEMENT_CHAR
    return text, held


class TokensToText:
    """A streaming token decoder that handles UTF-8 characters split across tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.spellings = {token: token_bytes for token_bytes, token in ranks.items()}
        transitions = {
            token: utf8_step(b"", token_bytes)
            for token, token_bytes in self.spellings.items()
        }
        loops = {
            token: text for token, (text, pending) in transitions.items() if not pending
        }
        self.loop_tokens = pa.array(loops.keys())
        self.loop_texts = pa.array(loops.values(), pa.large_string())

    def stream(self, tokens: Iterable[int | None]) -> Iterator[str]:
        """Yield the characters completed by each token. Unknown tokens are treated as an invalid byte."""
        pending = b""
        for token in tokens:
            text, pending = self._step(pending, token)
            yield text
        if pending:
            yield REPLACEMENT_CHAR

    def run(self, token_lists: pa.Array) -> pa.LargeStringArray:
        """Decode a batch of token lists to the same text as ``stream``. Null lists are treated as empty.

        Most tokens are self-loops on the start state and are decoded by a vectorised lookup. Any other token
        triggers sequential decoding until the decoder returns to the start state.
        """
        offsets = np.append(
            0, np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
        )
        tokens = token_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        text_indices = np.array(pc.index_in(tokens, self.loop_tokens).fill_null(-1))
        misses = np.flatnonzero(text_indices < 0)
        list_ends = offsets[np.searchsorted(offsets, misses, "right")]
        fallback_texts: dict[int, str] = {}
        for start, end in zip(misses.tolist(), list_ends.tolist()):
            if start not in fallback_texts:
                fallback_texts.update(enumerate(self._detour(tokens[start:end]), start))
        text_indices[list(fallback_texts)] = len(self.loop_texts) + np.arange(
            len(fallback_texts)
        )
        texts = pa.concat_arrays(
            [self.loop_texts, pa.array(fallback_texts.values(), pa.large_string())]
        )
        data, token_offsets = bytes_and_offsets(texts.take(text_indices))
        return binary_array(data, token_offsets[offsets]).view(pa.large_string())

    def _detour(self, tokens: np.ndarray) -> list[str]:
        """Decode tokens one at a time until the decoder returns to the start state or the input ends."""
        texts, pending = [], b""
        for token in map(int, tokens):
            text, pending = self._step(pending, token)
            texts.append(text)
            if not pending:
                return texts
        texts[-1] += REPLACEMENT_CHAR
        return texts

    def _step(self, held: bytes, token: int | None) -> tuple[str, bytes]:
        return utf8_step(held, self.spellings.get(token, b"\xff"))
