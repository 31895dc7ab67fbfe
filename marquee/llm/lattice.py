"""All spellings of words by the pieces of a subword vocabulary, many words at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from marquee.llm.words import _powers_up_to

_TABLE_BITS = 17
_MARK_BITS = 19
_MULTIPLIERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA24BAED4963EE407))


def _substring_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``_substring`` reads the hash of any column range."""
    power, inverse = _powers_up_to(codes.shape[1] + 1)
    sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: codes.shape[1]], axis=1, out=sums[:, 1:])
    return sums, inverse


def _piece_hash(piece: bytes) -> int:
    sums, _ = _substring_hashes(np.frombuffer(piece, np.uint8)[None])
    return int(sums[0, -1])


Arcs = tuple[int, np.ndarray, np.ndarray]


@dataclass
class PieceTable:
    """Finds the number of a piece by its hash: every piece sits in one of two tables."""

    hashes: np.ndarray  # [2, size]
    numbers: np.ndarray  # [2, size], the number of pieces where there is none
    marks: np.ndarray  # [size], by the top bits of a hash, whether any piece has them

    @staticmethod
    def build(pieces: list[bytes]) -> PieceTable:
        size = 1 << _TABLE_BITS
        held: list[dict[int, tuple[int, int]]] = [{}, {}]
        for number, piece in enumerate(pieces):
            entry, side = (_piece_hash(piece), number), 0
            while entry:  # whoever sits in the way moves to the other table
                slot = entry[0] * int(_MULTIPLIERS[side]) % 2**64 >> (64 - _TABLE_BITS)
                entry, held[side][slot] = held[side].get(slot), entry
                side = 1 - side
        table = PieceTable(
            np.zeros((2, size), np.uint64), np.full((2, size), len(pieces), np.int32), np.zeros(1 << _MARK_BITS, bool)
        )
        for side in (0, 1):
            for slot, (h, number) in held[side].items():
                table.hashes[side, slot], table.numbers[side, slot] = h, number
                table.marks[h >> (64 - _MARK_BITS)] = True
        return table

    def find(self, hashes: np.ndarray) -> np.ndarray:
        none = np.int32(self.numbers.max())
        out = np.full(hashes.shape, none, np.int32)
        for side in (0, 1):
            slots = (hashes * _MULTIPLIERS[side]) >> np.uint64(64 - _TABLE_BITS)
            np.copyto(out, self.numbers[side][slots], where=self.hashes[side][slots] == hashes)
        return out


@dataclass
class PieceLattice:
    """``weights`` are natural logarithms: one per piece, then minus infinity for "no such piece".  Any
    single byte can also be spelled out, at ``byte_weight``."""

    table: PieceTable
    weights: np.ndarray
    byte_weight: float
    longest: int

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length as one padded byte matrix, with their places and lengths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = np.where(sizes <= 48, -(-sizes // 8) * 8, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        for width in np.unique(widths).tolist():
            places = np.flatnonzero(widths == width)
            step = max(1, (1 << 17) // max(1, width))
            for k in range(0, len(places), step):
                some = places[k : k + step]
                data = b"".join([words[i].ljust(width, b"\0") for i in some.tolist()])
                yield np.frombuffer(data, np.uint8).reshape(len(some), width), some, sizes[some]

    def _arcs(self, codes: np.ndarray) -> list[list[Arcs]]:
        """For each byte i the pieces that start there: where they end, in which words, and their numbers."""
        sums, inverse = _substring_hashes(codes)
        sums, width, arcs = np.ascontiguousarray(sums.T), codes.shape[1], []
        for i in range(width):
            hashes = (sums[i + 1 : min(width, i + self.longest) + 1] - sums[i]) * inverse[i]
            ends, words = np.nonzero(self.table.marks[hashes >> np.uint64(64 - _MARK_BITS)])
            numbers = self.table.find(hashes[ends, words])
            found = numbers < len(self.weights) - 1
            ends, words, numbers = ends[found], words[found], numbers[found]
            cuts = np.searchsorted(ends, np.arange(len(hashes) + 1)).tolist()
            arcs.append([(i + k + 1, words[a:b], numbers[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])
        return arcs

    def _forward(self, codes: np.ndarray, arcs: list[list[Arcs]]) -> np.ndarray:
        """ahead[i]: the log of the summed probability of all spellings of the first i bytes."""
        ahead = np.full((codes.shape[1] + 1, len(codes)), -np.inf)
        ahead[0] = 0
        for i, ending in enumerate(arcs):
            np.logaddexp(ahead[i + 1], ahead[i] + self.byte_weight, out=ahead[i + 1])
            for end, there, numbers in ending:
                row = ahead[end]
                row[there] = np.logaddexp(row[there], ahead[i][there] + self.weights[numbers])
        return ahead

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """For every word the natural logarithm of the summed probability of all its spellings."""
        out = np.zeros(len(words))
        for codes, places, sizes in self._groups(words):
            ahead = self._forward(codes, self._arcs(codes))
            out[places] = ahead[sizes, np.arange(len(places))]
        return out

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece, and last any spelled-out byte, is expected in the words' spellings."""
        counts = np.zeros(len(self.weights))
        for codes, _, sizes in self._groups(words):
            arcs = self._arcs(codes)
            ahead = self._forward(codes, arcs)
            columns, width = np.arange(len(codes)), codes.shape[1]
            whole = ahead[sizes, columns]
            behind = np.full((width + 1, len(codes)), -np.inf)
            behind[sizes, columns] = 0
            used, times = [], []
            for i in reversed(range(width)):
                row = behind[i]
                one = behind[i + 1] + self.byte_weight
                counts[-1] += np.exp(ahead[i] + one - whole).sum()
                np.logaddexp(row, one, out=row)
                for end, there, numbers in arcs[i]:
                    arc = behind[end][there] + self.weights[numbers]
                    used.append(numbers)
                    times.append(np.exp(ahead[i][there] + arc - whole[there]))
                    row[there] = np.logaddexp(row[there], arc)
            if used:
                counts += np.bincount(np.concatenate(used), np.concatenate(times), len(counts))
        return counts
