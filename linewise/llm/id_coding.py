"""A compact binary form for token ids: blocks coded by a context-mixing range coder.

A block starts from nothing, so it can be read by itself.  While ids pass by,
three predictions are learned: the id that followed the last two ids (order
2), the one that followed the last id (order 1), and how often ids of each
size class occur (order 0).  The range is split among the three by how often
each was right when they were as sure as now; the right one narrows it.

Coding is sequential within a block, so many blocks are coded side by side,
one numpy lane each.  Everything is integer arithmetic: a block reads the
same on every machine.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096  # ids in a block
LANES = 2048  # blocks coded side by side
MAX_ID = (1 << 16) - 1
_HEADER = struct.Struct("<4sII")  # mark, number of ids, CRC-32 of the ids as unsigned 32-bit integers
_MARK = b"TID1"
_SLOTS = 512  # remembered contexts of each order
_SURE = 4  # levels of confidence
_BITS = 10  # shares and class frequencies are parts of 2 ** _BITS
_WHOLE = 1 << _BITS
_LEAST, _MOST = 24, _WHOLE - 24  # between these a share moves
_REFRESH = 256  # ids between two counts of the size classes; the first ones come sooner
_LOW, _TOP, _10, _32 = (np.uint64(x) for x in (1 << 32, _WHOLE - 1, _BITS, 32))


def _size_classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id's class, and each class's first id and width in bits: 16 classes for each doubling."""
    ids = np.arange(MAX_ID + 1)
    width = np.maximum(0, np.frexp(ids)[1] - 5)
    first = np.flatnonzero(np.r_[True, np.diff((ids >> width) + (width << 5)) != 0])
    return np.searchsorted(first, ids, "right") - 1, first, width[first]


def _next_shares() -> np.ndarray:
    """The share that follows each share, by order and by the part that was right: 0 for order 2, 1 for order 1, else 2."""
    share = np.arange(_WHOLE)
    up, down = (share + ((to - share) >> 4) for to in (_MOST, _LEAST))
    return np.concatenate([share, up, down, up, down, down]).astype(np.int16)


_CLASS, _FIRST, _WIDTH = _size_classes()
_CLASSES = len(_FIRST)
# Kind 0 is an id that order 1 or 2 has guessed, which takes the whole range; the others are the size classes.
_KIND = (_CLASS + 1).astype(np.uint8)
_KINDS = _CLASSES + 1
_FIRSTS = np.r_[0, _FIRST]
_WIDTHS = np.r_[0, _WIDTH].astype(np.uint64)
_OFFSETS = (np.uint64(1) << _WIDTHS) - np.uint64(1)  # the largest of each kind
_NEXT_SHARE = _next_shares()


class DamagedBlock(ValueError):
    """A block whose content does not fit its header."""


class _Predictions:
    """What each of ``lanes`` blocks has learned so far; of two rows, the first is for order 1, the second for order 2."""

    def __init__(self, lanes: int):
        self.lane, order = np.arange(lanes), np.arange(2)[:, None]
        self.memory = np.full(2 * lanes * _SLOTS, 0, np.int32)  # id and confidence
        self.memory_at = (order * lanes + self.lane) * _SLOTS
        self.shares = np.full(2 * lanes * _SURE * _SURE, _WHOLE // 4, np.int16)
        self.shares_at = (order * lanes + self.lane) * _SURE * _SURE
        self.next_at = order * 3 * _WHOLE
        self.kinds_at = self.lane * _KINDS
        self.mixed, self.slot = np.zeros((2, 2, lanes), np.int64)  # hashes of the last ids, places in the memory
        self.last = np.zeros(lanes, np.int64)
        self.counts = np.ones(lanes * _CLASSES, np.int64)
        self.recent: list[np.ndarray] = []
        self.seen = 0
        self.bounds = np.zeros((4, lanes), np.uint64)  # of the parts for order 2, order 1 and order 0
        self.bounds[3] = _WHOLE
        self._count_classes()

    def _count_classes(self) -> None:
        """Turn the counts of the size classes into parts of _WHOLE, at least one for each."""
        if self.recent:
            places = _KIND[np.stack(self.recent)] + (self.lane * _CLASSES - 1)
            self.counts += 24 * np.bincount(places.ravel(), minlength=len(self.counts))
            self.recent = []
        total = np.cumsum(self.counts.reshape(-1, _CLASSES), 1)
        edges = np.zeros((len(total), _CLASSES + 1), np.int32)
        # Every lane has seen as many ids.
        edges[:, 1:] = total * (_WHOLE - _CLASSES) // int(total[0, -1]) + np.arange(1, _CLASSES + 1)
        self.sizes = np.diff(edges)
        kinds = np.full((len(total), _KINDS), _WHOLE << _BITS, np.int32)
        kinds[:, 1:] = edges[:, :-1] | (self.sizes << _BITS)
        self.kinds = kinds.ravel()  # start and size of each kind

    def guess(self) -> bool:
        """Look up both guesses and how the range is split; tells whether the size classes were counted anew."""
        recount = self.seen % _REFRESH == 0 or self.seen in (16, 32, 64, 128)
        if recount and self.seen:
            self._count_classes()
        self.seen += 1
        np.right_shift(self.mixed, 4, out=self.slot)
        self.slot &= _SLOTS - 1
        self.slot += self.memory_at
        found = self.memory[self.slot]
        self.ids = found & MAX_ID
        self.sure = found >> 16
        self.context = self.shares_at + (self.sure[1] * _SURE + self.sure[0])
        self.share = self.shares[self.context]
        one, two = self.share.astype(np.int32)
        self.bounds[1] = two
        self.bounds[2] = two + 1 + ((_WHOLE - 2 - two) * one >> _BITS)
        return recount

    def learn(self, ids: np.ndarray, part: np.ndarray) -> None:
        """Take in the ids that came; ``part`` is 0 where order 2 guessed them, 1 for order 1, else 2."""
        # A hit makes a guess surer, a miss halves that; one that wasn't sure at all gives way.
        other = ids.astype(np.int32) - self.ids
        unsure = (self.sure - 1) >> 31
        surer = (self.sure >> 1) + (unsure + 2) * (other == 0).view(np.int8)
        np.minimum(surer, _SURE - 1, out=surer)
        other &= unsure
        other += self.ids
        self.memory[self.slot] = other | (surer << 16)
        self.shares[self.context] = _NEXT_SHARE[self.share + (self.next_at + part * _WHOLE)]
        self.recent.append(ids)
        np.multiply(self.last, 30011, out=self.mixed[1])
        self.last = ids
        np.multiply(ids, 40503, out=self.mixed[0])
        self.mixed[1] += self.mixed[0]


def _encode_lanes(ids: np.ndarray) -> list[np.ndarray]:
    """The coded words of each row of ``ids``."""
    lanes, steps = ids.shape
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, lane = np.zeros(lanes * (steps + 2), np.uint64), np.arange(lanes)
    begin = lane * (steps + 2)
    at, carry = begin.copy(), np.zeros(lanes, np.uint8)  # carry to the last word
    model = _Predictions(lanes)
    bounds = model.bounds.ravel()
    for column in np.ascontiguousarray(ids.T):
        column = column.astype(np.int64)
        model.guess()
        wrong = (column != model.ids).view(np.uint8)
        part = (wrong[1] + (wrong[0] & wrong[1])).astype(np.int64)
        place = part * lanes + lane
        start = bounds[place]
        piece = span >> _10
        add = piece * start
        span = piece * (bounds[place + lanes] - start)
        kind = (_KIND[column] & -(wrong[0] & wrong[1])).astype(np.int64)
        kinds = model.kinds[kind + model.kinds_at].astype(np.uint64)
        piece = span >> _10
        add += piece * (kinds & _TOP)
        span = piece * (kinds >> _10) >> _WIDTHS[kind]
        add += span * ((column - _FIRSTS[kind]).view(np.uint64) & _OFFSETS[kind])
        low += add
        carry += low < add
        full = (span < _LOW).nonzero()[0]
        places, rest = at[full], low[full]
        words[places - 1] += carry[full]  # carried on below
        carry[full] = 0
        words[places] = rest >> _32
        at[full] = places + 1
        low[full] = rest << _32
        span[full] <<= _32
        model.learn(column, part)
    words[at - 1] += carry
    for rest in (low >> _32, low & (_LOW - np.uint64(1))):
        words[at] = rest
        at += 1
    words, size = words.reshape(lanes, -1), at - begin
    for i in range(int(size.max()) - 1, 0, -1):
        words[:, i - 1] += (words[:, i] >> _32) * (i < size)
    return [w[:n].astype("<u4") for w, n in zip(words, size)]


def _decode_lanes(coded: list[np.ndarray], steps: int) -> np.ndarray:
    """The first ``steps`` ids of each row; what follows a row's own ids means nothing."""
    lanes = len(coded)
    lane, sizes = np.arange(lanes), np.array([len(w) for w in coded])
    words = np.concatenate([*coded, np.zeros(1, np.uint32)])
    end = np.cumsum(sizes)
    at = end - sizes + 2
    value = (words[at - 2].astype(np.uint64) << _32) | words[at - 1]
    span = np.full(lanes, 2**64 - 1, np.uint64)
    model, out = _Predictions(lanes), np.zeros((steps, lanes), np.int32)
    cuts, guessed = np.zeros((4, lanes), np.uint64), np.zeros((3, lanes), np.int64)
    cut, guess = cuts.ravel(), guessed.ravel()
    points_at = lane * _WHOLE
    for row in out:
        if model.guess():  # the kind of every point of the range
            points = np.repeat(np.tile(np.arange(1, _KINDS, dtype=np.uint8), lanes), model.sizes.ravel())
        guessed[0], guessed[1] = model.ids[1], model.ids[0]
        np.multiply(model.bounds, span >> _10, out=cuts)
        missed = (value >= cuts[2]).view(np.uint8)
        part = ((value >= cuts[1]).view(np.uint8) + missed).astype(np.int64)
        place = part * lanes + lane
        start = cut[place]
        value -= start
        span = cut[place + lanes] - start
        piece = span >> _10
        point = np.minimum(value // piece, _TOP).view(np.int64)
        kind = (points[point + points_at] & -missed).astype(np.int64)
        kinds = model.kinds[kind + model.kinds_at].astype(np.uint64)
        value -= piece * (kinds & _TOP)
        span = piece * (kinds >> _10) >> _WIDTHS[kind]
        offset = np.minimum(value // span, _OFFSETS[kind])
        value -= span * offset
        row[:] = ids = guess[place] + _FIRSTS[kind] + offset.view(np.int64)
        full = (span < _LOW).nonzero()[0]
        places = at[full]
        value[full] = (value[full] << _32) | words[np.minimum(places, end[full])]
        at[full] = places + 1
        span[full] <<= _32
        model.learn(ids, part)
    return out.T


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each array of up to BLOCK ids, 0 to MAX_ID, in its binary form."""
    out: list[bytes] = []
    for first in range(0, len(blocks), LANES):
        some = blocks[first : first + LANES]
        if any(len(b) and not 0 <= b.min() <= b.max() <= MAX_ID for b in some):
            raise ValueError(f"ids must be from 0 to {MAX_ID}")
        ids = np.zeros((len(some), max(map(len, some))), np.int32)
        for row, block in zip(ids, some):
            row[: len(block)] = block
        for block, words in zip(some, _encode_lanes(ids)):
            head = _HEADER.pack(_MARK, len(block), zlib.crc32(np.asarray(block, "<u4")))
            out.append(head + words.tobytes())
    return out


def decode_blocks(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; raises ``DamagedBlock`` if one doesn't match its checksum."""
    out: list[np.ndarray] = []
    for first in range(0, len(coded), LANES):
        some = coded[first : first + LANES]
        if any(len(c) < _HEADER.size or len(c) % 4 for c in some):
            raise DamagedBlock("a block is cut short")
        heads = [_HEADER.unpack_from(c) for c in some]
        if any(mark != _MARK or n > BLOCK for mark, n, _ in heads):
            raise DamagedBlock("not a block of token ids")
        ids = _decode_lanes([np.frombuffer(c, "<u4", offset=_HEADER.size) for c in some], max(n for _, n, _ in heads))
        for row, (_, n, checksum) in zip(ids, heads):
            block = row[:n].astype("<u4")
            if zlib.crc32(block) != checksum:
                raise DamagedBlock("a block's ids don't match its checksum")
            out.append(block)
    return out
