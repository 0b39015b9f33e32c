"""A range coder for token ids, adaptive and mixing contexts of order 0 to 2.

Ids are cut into blocks that start afresh, so any block can be read alone.  For each id
the last id that followed the same two ids (order 2) and the same one id (order 1) are the
guesses.  The chances of "order 2 is right", "order 1 is right" or "neither: an id in this
class" (order 0) are the mean of two adaptive tables: one chosen by how well both guesses
did last time, one by how the id before was coded.  Each class is twice as wide as the one
below it, and all ids in it are equally likely.

All blocks of a call advance together, one id at a time, so numpy does each step for all.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK = 4096
SLOTS = 1 << 10
#: The first id of each class, after two places for right guesses, and how many bits tell its ids apart.
STARTS = np.array([0, 0, 0, *(1 << np.arange(5, 17)), 1 << 20])
BITS = np.array([0, 0, 5, *range(5, 16), 20, 28], np.uint64)
SYMBOLS = len(STARTS)  # 16
#: Tables hold running sums of chances up to ``TOTAL``; no chance falls below ``LEAST`` - 31,
#: which leaves room for ids of 28 bits.
TOTAL, LEAST, RATE = 1 << 14, 40, 5
COLUMNS = np.arange(SYMBOLS)
#: A table moves as one item, which is faster than number by number.
ROW = np.dtype((np.void, 2 * SYMBOLS))
#: What each symbol draws the running sums towards.
TARGETS = (COLUMNS * LEAST + (COLUMNS > COLUMNS[:, None]) * (TOTAL - SYMBOLS * LEAST)).astype(np.int16).view(ROW)[:, 0]
#: The interval is kept wider than ``NARROW``; 16 bits at a time leave at the upper end.
NARROW, KEPT, WORD, SUMS = np.uint64(1 << 40), np.uint64(40), np.uint64(16), np.uint64(15)


class Block(NamedTuple):
    """Coded ids: how many, the crc32 of all as 32-bit integers, the code."""

    n: int
    crc32: int
    data: bytes


def numbers(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.int16).reshape(-1, SYMBOLS)


class Contexts:
    """Guesses and chances of each block, as the ids so far left them."""

    def __init__(self, blocks: int):
        self.seen_at = np.arange(2 * blocks).reshape(2, blocks) * SLOTS
        self.seen = np.zeros(2 * blocks * SLOTS, np.int32)  # 4 * guess + how often it held, 2 at most
        self.places = np.arange(blocks) * SYMBOLS
        self.tables_at = np.arange(blocks) * (9 + SYMBOLS)
        self.tables = np.tile((COLUMNS * TOTAL // SYMBOLS).astype(np.int16), (blocks * (9 + SYMBOLS), 1))
        self.tables = self.tables.view(ROW)[:, 0]
        self.slots = np.zeros((2, blocks), np.int64)
        self.last, self.symbols = np.zeros(blocks, np.int32), np.zeros(blocks, np.int64)

    def predict(self) -> np.ndarray:
        """For each block, the sums of the chances before each symbol that may come next."""
        self.at = self.seen_at + self.slots
        seen = self.seen.take(self.at)
        self.guess, self.held = seen >> 2, seen & 3
        self.first = self.tables_at + (self.held[0] * 3 + self.held[1])
        self.second = self.tables_at + (self.symbols + 9)
        self.one, self.other = numbers(self.tables[self.first]), numbers(self.tables[self.second])
        self.sums = (self.one + self.other).view(np.uint16)
        return self.sums

    def share(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the chances of the symbols start, and how large they are."""
        at = self.places + symbols
        start = self.sums.take(at)
        end = np.where(symbols == SYMBOLS - 1, 2 * TOTAL, self.sums.take(at + 1, mode="clip"))
        return start.astype(np.uint64), (end - start).astype(np.uint64)

    def learn(self, symbols: np.ndarray, ids: np.ndarray) -> None:
        targets = numbers(TARGETS[symbols])
        for at, table in ((self.first, self.one), (self.second, self.other)):
            self.tables[at] = (table + ((targets - table) >> RATE)).view(ROW)[:, 0]
        self.seen[self.at] = ids * 4 + np.where(self.guess == ids, (self.held + 3) >> 1, 0)
        self.slots[0] = (self.last * 40503 + ids * 30011 >> 3) & (SLOTS - 1)
        self.slots[1] = ids & (SLOTS - 1)
        self.last, self.symbols = ids, symbols


def encode_blocks(ids: np.ndarray, block: int = BLOCK) -> list[Block]:
    """The blocks of some ids from 0 to 2^28; the last block may be shorter."""
    if ids.size and int(ids.max()) >> 28:
        raise ValueError("ids of over 28 bits")
    count = -(-len(ids) // block)
    grid = np.zeros(count * block, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(count, block).T)
    contexts = Contexts(count)
    low, width = np.zeros(count, np.uint64), np.full(count, 1 << 56, np.uint64)
    room = 3 * block + 8
    words, ends = np.zeros(count * room, np.uint32), np.arange(count) * room
    for now in grid[:block if count > 1 else len(ids)]:
        contexts.predict()
        kinds = np.searchsorted(STARTS, now, "right") - 1
        symbols = np.where(contexts.guess[0] == now, 0, np.where(contexts.guess[1] == now, 1, kinds))
        start, share = contexts.share(symbols)
        unit = width >> SUMS
        low += start * unit
        width = share * unit >> BITS.take(symbols)
        low += np.where(symbols > 1, now - STARTS.take(symbols), 0).astype(np.uint64) * width
        who = np.flatnonzero(width < NARROW)
        while who.size:
            words[ends[who]] = low[who] >> KEPT  # a 17th bit belongs to the word before
            ends[who] += 1
            low[who] = (low[who] & (NARROW - np.uint64(1))) << WORD
            width[who] <<= WORD
            who = who[width[who] < NARROW]
        contexts.learn(symbols, now)
    for _ in range(4):  # what is left of the interval's lower end
        words[ends] = low >> KEPT
        low = (low & (NARROW - np.uint64(1))) << WORD
        ends += 1
    out = []
    for row, end in enumerate(ends.tolist()):
        code, part = words[row * room:end], ids[row * block:(row + 1) * block]
        carried = int.from_bytes((code >> 16).astype(">u2").tobytes()) << 16
        data = (int.from_bytes(code.astype(">u2").tobytes()) + carried).to_bytes(2 * len(code))
        out.append(Block(len(part), zlib.crc32(part.astype("<u4").tobytes()), data.rstrip(b"\0")))
    return out


def decode_blocks(blocks: list[Block]) -> np.ndarray:
    """The ids of the blocks in a row; raises ValueError where a block's checksum fails."""
    if not blocks:
        return np.zeros(0, np.uint32)
    count, steps = len(blocks), max(block.n for block in blocks)
    room = max(len(block.data) for block in blocks) // 2 + 8
    # The interval starts with 56 bits, so the first of four words has only eight.
    words = np.frombuffer(b"".join((b"\0" + block.data).ljust(2 * room, b"\0") for block in blocks), ">u2").astype(np.uint64)
    grid = np.zeros((steps, count), np.int32)
    contexts, width = Contexts(count), np.full(count, 1 << 56, np.uint64)
    at, last = np.arange(count) * room, len(words) - 1
    code = np.zeros(count, np.uint64)
    for _ in range(4):
        code = (code << WORD) | words[at]
        at += 1
    for step in range(steps):
        sums = contexts.predict()
        unit = width >> SUMS
        place = np.minimum(code // unit, 2 * TOTAL - 1).astype(np.uint16)
        passed = np.bitwise_count((sums <= place[:, None]).view(np.uint64))  # eight symbols in each number
        symbols = (passed[:, 0] + passed[:, 1]).astype(np.int64) - 1
        start, share = contexts.share(symbols)
        code -= start * unit
        width = share * unit >> BITS.take(symbols)
        rest = code // width
        code -= rest * width
        now = np.where(symbols > 1, STARTS.take(symbols) + rest.astype(np.int64), np.where(symbols == 0, *contexts.guess)).astype(np.int32)
        who = np.flatnonzero(width < NARROW)
        while who.size:
            code[who] = (code[who] << WORD) | words[np.minimum(at[who], last)]
            at[who] += 1
            width[who] <<= WORD
            who = who[width[who] < NARROW]
        grid[step] = now
        contexts.learn(symbols, now)
    out = [np.ascontiguousarray(ids[:block.n]) for ids, block in zip(grid.T.astype("<u4"), blocks)]
    for number, (ids, block) in enumerate(zip(out, blocks)):
        if zlib.crc32(ids.tobytes()) != block.crc32:
            raise ValueError(f"block {number} is damaged")
    return np.concatenate(out)
