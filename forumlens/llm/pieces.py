"""SentencePiece encoding and decoding of whole text columns.

No piece holds a space after another character, so each word with the spaces
before it is segmented on its own, equal words once, and all words of a batch
take each step together. How a word is cut depends on the kind of vocabulary:

- Unigram: the segmentation with the highest sum of piece scores. All pieces
  form one Aho-Corasick automaton. A single pass over the text moves through
  it, and at every position the output links name the pieces that end there,
  each of which may improve the best score up to that point (Viterbi).
- Byte-pair: characters are merged step by step. Of all neighbours that form a
  piece together, those with the best piece merge first, the leftmost of equals.

The ids are SentencePiece's own but for the character U+2581, which
SentencePiece turns into a space and which is spelled in bytes here.
"""

from __future__ import annotations

import heapq
import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlens.llm.words import mixed, powers, prefix_hash, ranges, text_chunks

_SPACE = "▁"
#: Most characters of a word that is merged together with others; longer words are merged one by one.
_TOGETHER = 256
_NEVER = np.iinfo(np.int32).max


class Vocabulary:
    """The pieces of a SentencePiece model: bytes (with plain spaces), scores and special ids."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(model_file))
        parts = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        kinds = parts.trainer_spec
        if kinds.model_type not in (kinds.UNIGRAM, kinds.BPE):
            raise ValueError("the vocabulary is neither a unigram nor a byte-pair model")
        self.merges = kinds.model_type == kinds.BPE
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.bytes_of = [b"" if special[i] else bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(_SPACE, " ").encode()
                         for i, n in enumerate(names)]
        self.scores = np.array([model.get_score(i) for i in range(size)])
        self.normal = [i for i in range(size) if not special[i] and not model.is_byte(i)]
        self.byte_ids = np.full(256, model.unk_id())
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[self.bytes_of[i][0]] = i
        if any(b" " in self.bytes_of[i].lstrip(b" ") for i in self.normal):
            raise ValueError("the vocabulary has pieces that go on after a word's end")
        self.unknown_score = min((self.scores[i] for i in self.normal), default=0.0) - 10
        self._automaton: tuple[np.ndarray, ...] | None = None
        self._pairs: _Pairs | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None, "_pairs": None}  # tasks build them again, which is faster than sending them

    def automaton(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(next state by state and byte, piece that ends in a state or -1, next shorter state with a piece)."""
        if self._automaton is None:
            children: list[dict[int, int]] = [{}]
            piece = [-1]
            for i in self.normal:
                node = 0
                for byte in self.bytes_of[i]:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        piece.append(-1)
                    node = children[node][byte]
                piece[node] = i
            step = np.zeros((len(children), 256), np.int32)
            fail, output = [0] * len(children), np.zeros(len(children), np.int32)
            waiting = deque([0])
            while waiting:
                node = waiting.popleft()
                if node:
                    step[node] = step[fail[node]]
                    output[node] = fail[node] if piece[fail[node]] >= 0 else output[fail[node]]
                for byte, child in children[node].items():
                    fail[child] = int(step[node, byte]) if node else 0
                    waiting.append(child)
                for byte, child in children[node].items():
                    step[node, byte] = child
            self._automaton = step, np.array(piece, np.int32), output
        return self._automaton

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of every text; null and empty texts have none."""
        lists = [pa.array([], pa.list_(pa.int32()))]
        for _, _, data, offsets in text_chunks(texts):
            data, offsets = _with_leading_space(data, offsets)
            space = data == 32
            first = np.zeros(len(data) + 1, bool)
            first[offsets] = True
            first[1:-1] |= space[1:] & ~space[:-1]
            cuts = np.flatnonzero(first)
            sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
            codes = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) * inverse[cuts[:-1]] + np.diff(cuts).astype(np.uint64))
            _, example, word = np.unique(codes, return_index=True, return_inverse=True)
            cut = self._merge if self.merges else self._segment
            ids, begin = cut(data, cuts[example], cuts[example + 1]) if len(codes) else (np.empty(0, np.int32), np.zeros(1, np.int64))
            counts = np.diff(begin)[word]
            ends = np.concatenate([[0], np.cumsum(counts)])
            flat = ids[np.arange(ends[-1]) + np.repeat(begin[:-1][word] - ends[:-1], counts)]
            lists.append(pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, offsets)], pa.int32()), pa.array(flat, pa.int32())))
        return pa.concat_arrays(lists)

    def _segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words ``data[start:end]`` one after another, and where each word's begin."""
        step, piece, output = self.automaton()
        width = np.array([len(b) for b in self.bytes_of])
        lengths = ends - starts
        home = np.concatenate([[0], np.cumsum(lengths + 1)])
        best, last = np.full(home[-1], -np.inf), np.full(home[-1], -1, np.int32)
        best[home[:-1]] = 0
        order = np.argsort(-lengths, kind="stable")
        state = np.zeros(len(starts), np.int32)
        for position in range(int(lengths.max())):
            rows = order[:np.searchsorted(-lengths[order], -position, side="left")]
            byte = data[starts[rows] + position]
            state[rows] = step[state[rows], byte]
            here = home[rows] + position + 1
            node = np.where(piece[state[rows]] >= 0, state[rows], output[state[rows]])
            alive = np.flatnonzero(node)
            while len(alive):
                ending = piece[node[alive]]
                score = best[here[alive] - width[ending]] + self.scores[ending]
                better = score > best[here[alive]]
                best[here[alive[better]]], last[here[alive[better]]] = score[better], ending[better]
                node[alive] = output[node[alive]]
                alive = alive[node[alive] > 0]
            # A character without a piece that leads here is spelled in bytes, stored as minus its length minus 1.
            character_end = (position + 1 == lengths[rows]) | ((data[np.minimum(starts[rows] + position + 1, len(data) - 1)] & 0xC0) != 0x80)
            lost = np.flatnonzero(character_end)
            size = np.ones(len(lost), np.int64)
            for back in range(3):
                size += (size == back + 1) & ((data[np.maximum(starts[rows[lost]] + position - back, 0)] & 0xC0) == 0x80)
            score = best[here[lost] - size] + self.unknown_score
            better = score > best[here[lost]]
            best[here[lost[better]]], last[here[lost[better]]] = score[better], -1 - size[better]
        # Walk back from every word's end and mark where its pieces end.
        marked = np.full(home[-1], -1, np.int32)
        at, rows = lengths.copy(), np.arange(len(starts))
        while len(rows):
            spot = home[rows] + at[rows]
            ending = last[spot]
            spelled = ending < 0
            marked[spot[~spelled]] = ending[~spelled]
            size = np.where(spelled, -1 - ending, width[ending])
            for back in range(4):
                part = spelled & (size > back)
                marked[spot[part] - back] = self.byte_ids[data[starts[rows[part]] + at[rows[part]] - 1 - back]]
            at[rows] -= size
            rows = rows[at[rows] > 0]
        used = np.flatnonzero(marked >= 0)
        return marked[used], np.searchsorted(used, home)

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_segment``, by merging neighbours."""
        if self._pairs is None:
            self._pairs = _Pairs(self)
        pairs = self._pairs
        index, lengths = ranges(starts, ends)
        own, begin = data[index], np.concatenate([[0], np.cumsum(lengths)])
        opens = (own & 0xC0) != 0x80
        opens[begin[:-1]] = True
        spots = np.flatnonzero(opens)
        first = np.searchsorted(spots, begin)
        sizes = np.diff(first)
        # Every word is followed by one symbol that merges with nothing.
        home = first[:-1] + np.arange(len(starts))
        symbols = np.full(len(spots) + len(starts), pairs.none, np.int64)
        places = np.arange(len(spots)) + np.repeat(np.arange(len(starts)), sizes)
        symbols[places] = pairs.characters(own, spots, np.diff(np.append(spots, len(own))))
        low = 0
        while low < _TOGETHER:
            high = max(4, 2 * low)
            words = np.flatnonzero((sizes > max(low, 1)) & (sizes <= high))
            if len(words):
                pairs.merge_together(symbols, home[words], sizes[words])
            low = high
        for word in np.flatnonzero(sizes > _TOGETHER):
            pairs.merge_one(symbols, home[word], home[word] + sizes[word])
        symbols = symbols[places]
        unknown = symbols >= len(self.bytes_of)
        marked = np.where(np.repeat(unknown, np.diff(np.append(spots, len(own)))), self.byte_ids[own], -1).astype(np.int32)
        marked[spots[~unknown]] = symbols[~unknown]
        used = np.flatnonzero(marked >= 0)
        return marked[used], np.searchsorted(used, begin)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of piece ids; null lists give null. Special and unknown ids stand for nothing."""
        width = np.array([len(b) for b in self.bytes_of])
        table, begin = np.frombuffer(b"".join(self.bytes_of), np.uint8), np.concatenate([[0], np.cumsum(width)])
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = np.array(ids.value_lengths().fill_null(0)).astype(np.int64)
        stops = np.concatenate([[0], np.cumsum(lengths)])
        texts: list[str | None] = []
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        row = 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(stops, stops[row] + (1 << 19), side="right")) - 1)
            own = flat[stops[row]:stops[end]]
            ends = np.concatenate([[0], np.cumsum(width[own])])
            data = table[np.arange(ends[-1]) + np.repeat(begin[own] - ends[:-1], width[own])].tobytes()
            for i in range(row, end):
                text = data[ends[stops[i] - stops[row]]:ends[stops[i + 1] - stops[row]]]
                texts.append(None if missing[i] else text.removeprefix(b" ").decode("utf-8", "replace"))
            row = end
        return pa.array(texts, pa.string())


class _Pairs:
    """Which two symbols merge into which piece.

    Symbols are piece ids, then numbers for characters that occur in pieces
    only, then ``none`` for all other characters. Merged symbols leave -1 behind.
    """

    def __init__(self, vocabulary: Vocabulary):
        text = {vocabulary.bytes_of[i].decode(): i for i in vocabulary.normal}
        number = dict(text)
        for character in sorted({c for piece in text for c in piece} - set(text)):
            number[character] = len(vocabulary.bytes_of) + len(number) - len(text)
        self.none = len(vocabulary.bytes_of) + len(number) - len(text)
        self.table = {number[piece[:i]] * (self.none + 1) + number[piece[i:]]: whole
                      for piece, whole in text.items() for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number}
        self.keys = np.array(sorted(self.table) + [np.iinfo(np.int64).max])
        self.pieces = np.array([self.table[k] for k in self.keys[:-1].tolist()] + [self.none])
        self.rank = np.full(self.none + 1, _NEVER, np.int32)
        self.rank[vocabulary.normal] = np.unique(-vocabulary.scores[vocabulary.normal], return_inverse=True)[1]
        single = sorted((int.from_bytes(c.encode(), "little"), n) for c, n in number.items() if len(c) == 1)
        self.codes, self.numbers = (np.array(x, np.int64) for x in zip(*single, (1 << 40, self.none)))

    def characters(self, data: np.ndarray, spots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Symbols of the characters that begin at ``spots``."""
        codes = data[spots].astype(np.int64)
        for i in range(1, 4):
            longer = np.flatnonzero(sizes > i)
            codes[longer] |= data[spots[longer] + i].astype(np.int64) << (8 * i)
        codes[sizes > 4] = -1
        at = np.searchsorted(self.codes, codes)
        return np.where(self.codes[at] == codes, self.numbers[at], self.none)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pieces that pairs of symbols merge into, ``none`` where they do not."""
        keys = left * (self.none + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.pieces[at], self.none)

    def merge_together(self, symbols: np.ndarray, home: np.ndarray, sizes: np.ndarray) -> None:
        """Merge the words at ``home``, in each step the best pair of every word."""
        width = int(sizes.max()) + 1
        column = np.arange(width)
        inside = column < sizes[:, None]
        own = np.full((len(home), width + 1), self.none)
        own[:, :-1][inside] = symbols[(home[:, None] + column)[inside]]
        into = np.full((len(home), width), self.none)
        into[inside] = self.joined(own[:, :-1][inside], own[:, 1:][inside])
        after, before = np.tile(column + 1, (len(home), 1)), np.tile(column - 1, (len(home), 1))
        ranks, rows = self.rank[into], np.arange(len(home))
        while len(rows):
            best = ranks.argmin(axis=1)
            alive = ranks[np.arange(len(rows)), best] < _NEVER
            if not alive.all():
                ranks, rows, best = ranks[alive], rows[alive], best[alive]
            line, gone = np.arange(len(rows)), after[rows, best]
            right, left = after[rows, gone], before[rows, best]
            own[rows, best], own[rows, gone] = into[rows, best], -1
            after[rows, best], before[rows, right] = right, best
            ranks[line, gone] = _NEVER
            # Before a word's first symbol comes column -1, the last one, which merges with nothing.
            for a, b in ((best, right), (left, best)):
                into[rows, a] = self.joined(own[rows, a], own[rows, b])
                ranks[line, a] = self.rank[into[rows, a]]
        symbols[(home[:, None] + column)[inside]] = own[:, :-1][inside]

    def merge_one(self, symbols: np.ndarray, start: int, end: int) -> None:
        """Merge one word with a queue of its pairs."""
        own = symbols[start:end + 1].tolist()
        after, before = list(range(1, len(own) + 1)), list(range(-1, len(own) - 1))
        into = self.joined(symbols[start:end], symbols[start + 1:end + 1])
        waiting = [(int(self.rank[into[i]]), i, own[i], own[i + 1]) for i in np.flatnonzero(into != self.none).tolist()]
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right = heapq.heappop(waiting)
            gone = after[at]
            if own[at] != left or own[gone] != right:
                continue
            own[at], own[gone] = self.table[left * (self.none + 1) + right], -1
            after[at] = after[gone]
            before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                piece = self.table.get(own[a] * (self.none + 1) + own[b]) if a >= 0 else None
                if piece is not None:
                    heapq.heappush(waiting, (int(self.rank[piece]), a, own[a], own[b]))
        symbols[start:end] = own[:-1]


def _with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a space before every text that is not empty."""
    filled = np.diff(offsets) > 0
    grown = offsets + np.concatenate([[0], np.cumsum(filled)])
    out = np.full(grown[-1], 32, np.uint8)
    shift = np.repeat(np.cumsum(filled), np.diff(offsets))
    out[np.arange(len(data)) + shift] = data
    return out, grown


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of ``text``; null and empty texts have an empty array."""
    return F.arrow_udf(vocabulary.encode, "array<int>")(text)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of an array of piece ids. Decoding what ``encoded`` gives restores every text exactly; null stays null."""
    return F.arrow_udf(vocabulary.decode, "string")(ids)
