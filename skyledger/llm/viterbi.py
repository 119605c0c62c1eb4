"""Streaming Viterbi segmentation of text into SentencePiece ids.

Each position stores one backpointer to the start of its best last piece. Only positions less than
one piece length behind the current position can still be extended. Once all their paths converge on
a boundary, the pieces before it are final: their ids are committed and their text is discarded.

In a unigram model, the best path has the highest total score. BPE scores are merge priorities and
are not additive, so in a BPE model a piece may follow another only if applying the merges to their
concatenation reproduces the same two pieces. This leaves exactly one path to each position, which
matches the result of running BPE on the whole text.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from skyledger.llm.batches import expand_ranges
from skyledger.llm.characters import HASH_MULTIPLIER
from skyledger.llm.vocabularies import PieceModel

# SentencePiece scores an unknown character this much below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_NEG_INF = float("-inf")

_MAX_LANE_LENGTH = 64
# An end-of-word sentinel above the Unicode range, and the bit width that fits it or any code point.
_END, _SIGN_BITS = 0x110000, 21
# The transition hash table has 2 ** _TABLE_BITS slots and is cleared once it is half full.
_TABLE_BITS = 20
_FREE = -1

# The backpointer (start of the best last piece) and best path score for each position in a window.
_Paths = tuple[tuple[int, ...], tuple[float, ...]]


class _BoundedCache(dict):
    """Memoizes a function by argument, evicting all entries once `max_size` is reached."""

    def __init__(self, function: Callable, max_size: int):
        super().__init__()
        self._function, self._limit = function, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._function(key)
        return value


class StreamingViterbi:
    """Segments normalized text. Its only state is the uncommitted window, so transitions are cached."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {piece: score for piece, (_, score) in model.pieces.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._unfinished = {
            piece[:end] for piece in model.pieces for end in range(len(piece))
        }
        self._longest = max(map(len, model.pieces))
        self._steps = _BoundedCache(self.commit, 1 << 16)
        self._known_paths = _BoundedCache(self._search, 1 << 14)
        self._last_merged = _BoundedCache(self._merge, 1 << 17)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each token id as soon as no later character can change it."""
        window, transitions = "", self._steps
        max_cached_length = commit_threshold = 2 * self._longest
        for character in characters:
            window += character
            if len(window) <= max_cached_length:
                ids, window = transitions[window]
                yield from ids
            elif len(window) > commit_threshold:
                # Paths may not converge on periodic text. Back off exponentially between commit
                # attempts to keep the total work linear.
                ids, window = self.commit(window)
                commit_threshold = 2 * len(window)
                yield from ids
        yield from self.finish(window)

    def commit(self, window: str) -> tuple[tuple[int, ...], str]:
        """Return the ids up to the last boundary all surviving paths share, and the remaining text."""
        if window in self._unfinished:
            return (), window
        candidate_starts = range(
            max(len(window) - self._longest, 0) + 1, len(window) + 1
        )
        survivors = {
            start for start in candidate_starts if window[start:] in self._unfinished
        }
        paths = self._paths(window[:-1])
        backpointers = (*paths[0], self._last_piece(window, len(window), *paths)[0])
        while len(survivors) > 1:
            latest = max(survivors)
            survivors.remove(latest)
            survivors.add(backpointers[latest])
        boundary = survivors.pop()
        return self._trace(window, backpointers, boundary), window[boundary:]

    def finish(self, window: str) -> tuple[int, ...]:
        """Return the ids for the uncommitted window at the end of the input."""
        return self._trace(window, self._paths(window)[0], len(window))

    def _paths(self, window: str) -> _Paths:
        return (
            self._known_paths[window]
            if len(window) <= _MAX_LANE_LENGTH
            else self._search(window)
        )

    def _search(self, window: str) -> _Paths:
        backpointers, path_scores = [0], [0.0]
        for end in range(1, len(window) + 1):
            start, score = self._last_piece(window, end, backpointers, path_scores)
            backpointers.append(start)
            path_scores.append(score)
        return tuple(backpointers), tuple(path_scores)

    def _last_piece(
        self,
        window: str,
        end: int,
        backpointers: Sequence[int],
        path_scores: Sequence[float],
    ) -> tuple[int, float]:
        """Return the start and path score of the best piece ending at `end` (longest on a tie)."""
        scores = self._scores
        starts = range(max(end - self._longest, 0), end - 1)
        if self._model.is_bpe:
            for start in starts:
                if window[start:end] in scores:
                    if (
                        self._last_merged[window[backpointers[start] : end]]
                        == end - start
                    ):
                        return start, 0.0
            return end - 1, 0.0
        best_start = end - 1
        best_score = path_scores[end - 1] + scores.get(
            window[end - 1], self._unknown_score
        )
        for start in reversed(starts):
            if (
                score := path_scores[start] + scores.get(window[start:end], _NEG_INF)
            ) >= best_score:
                best_start, best_score = start, score
        return best_start, best_score

    def _merge(self, text: str) -> int:
        """Apply BPE merges and return the last piece's length, or 0 if more than two pieces remain."""
        pieces, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, _NEG_INF) for left, right in zip(pieces, pieces[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NEG_INF:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], _NEG_INF)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], _NEG_INF)
        return len(pieces[-1]) if len(pieces) <= 2 else 0

    def _trace(
        self, window: str, backpointers: Sequence[int], end: int
    ) -> tuple[int, ...]:
        """Backtrack from `end` to get the path's ids. Unknown characters use byte fallback."""
        model, ids = self._model, []
        while end:
            piece, end = window[backpointers[end] : end], backpointers[end]
            if piece in model.pieces:
                ids.append(model.pieces[piece][0])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in reversed(piece.encode()))
            else:
                ids.append(model.unknown_id)
        return tuple(reversed(ids))


class BatchedViterbi:
    """Segments a batch of words in lockstep, advancing each by one character per iteration.

    Each window has a state id, so a transition is a lookup by state and character that numpy
    vectorizes across all words. Only cache misses are computed by `StreamingViterbi`.
    """

    def __init__(self, model: PieceModel):
        self.viterbi = StreamingViterbi(model)
        self._forget()

    def encode(
        self, code_points: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at offsets `starts`, returning their token ids and per-word counts."""
        if self._room <= 0:
            self._forget()
        lengths = np.diff(starts, append=len(code_points))
        symbols = np.insert(code_points, starts + lengths, _END)
        starts = starts + np.arange(len(starts))
        id_offsets, id_counts = np.zeros((2, len(symbols)), np.int32)

        is_long = lengths > _MAX_LANE_LENGTH
        cursors = starts[~is_long]
        states = np.zeros(len(cursors), np.int64)
        while len(cursors):
            inputs = symbols.take(cursors)
            next_states, id_offsets[cursors], id_counts[cursors] = self._look_up(
                states << _SIGN_BITS | inputs
            ).T
            active = np.flatnonzero(inputs != _END)
            cursors = cursors.take(active) + 1
            states = next_states.take(active).astype(np.int64)

        ids = self._committed[:]
        for start, length in zip(starts[is_long], lengths[is_long]):
            id_offsets[start] = len(ids)
            ids.extend(
                self.viterbi.stream(map(chr, symbols[start : start + length].tolist()))
            )
            id_counts[start] = len(ids) - id_offsets[start]
        commits = np.flatnonzero(id_counts)
        _, indices = expand_ranges(id_offsets[commits], id_counts[commits])
        return np.frombuffer(ids, np.int32).take(indices), np.add.reduceat(
            id_counts, starts
        )

    def _forget(self) -> None:
        self._windows, self._numbers = [""], {"": 0}
        self._committed = array("i")
        self._keys = np.full(1 << _TABLE_BITS, _FREE)
        self._steps = np.zeros((len(self._keys), 3), np.int32)
        self._room = len(self._keys) // 2

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's transition. Misses are computed, and cached while capacity remains."""
        slots = self._places(keys)
        transitions = self._steps.take(slots, axis=0)
        misses = np.flatnonzero(self._keys.take(slots) == _FREE)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array([self._take(key) for key in new_keys.tolist()])
            transitions[misses] = computed[inverse]
            self._room -= len(new_keys)
            while len(new_keys) and self._room > 0:
                free_slots, first = np.unique(self._places(new_keys), return_index=True)
                self._keys[free_slots], self._steps[free_slots] = (
                    new_keys[first],
                    computed[first],
                )
                new_keys, computed = np.delete(new_keys, first), np.delete(
                    computed, first, axis=0
                )
        return transitions

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first free slot if the key is absent."""
        slots = (
            keys.view(np.uint64) * np.uint64(HASH_MULTIPLIER)
            >> np.uint64(64 - _TABLE_BITS)
        ).view(int)
        probing = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != _FREE)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots

    def _take(self, key: int) -> tuple[int, int, int]:
        """Compute a transition: the next state, and the offset and count of the ids it commits."""
        state, symbol = divmod(key, 1 << _SIGN_BITS)
        if symbol == _END:
            ids = self.viterbi.finish(self._windows[state])
            window = ""
        else:
            ids, window = self.viterbi.commit(self._windows[state] + chr(symbol))
        if window not in self._numbers:
            self._numbers[window] = len(self._windows)
            self._windows.append(window)
        self._committed.extend(ids)
        return self._numbers[window], len(self._committed) - len(ids), len(ids)
