"""Secrets in texts: fixed patterns, and formats learned from the credentials those patterns find.

Credentials found by the patterns are labelled examples. For each kind, grammar
inference builds the prefix tree of its examples and merges states whose
continuations do not differ statistically, which leaves a small probabilistic
automaton. Another automaton describes ordinary tokens. A token that a
credential automaton explains much better than the ordinary one is a secret too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.words import mixed, powers, prefix_hash, text_chunks

#: Pattern kinds in output order, and the kind of secrets that only a learned format finds.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
#: Distinct examples from which an automaton is learned: of each kind of credential, and of ordinary tokens,
#: which are more varied.
EXAMPLES = 400
ORDINARY_EXAMPLES = 4_000
#: Ordinary tokens are chosen in so many groups by hash. A group needs few enough rows that Spark limits it before the shuffle.
ORDINARY_GROUPS = 8
#: Log-likelihood ratio from which a token is a secret.
LEAST_RATIO = 20.0
#: Shortest token that is judged by its format.
LEAST_TOKEN = 12

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")

#: Symbol classes of the automata; byte values outside them separate tokens.
_SYMBOLS = (b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"+/=", b"_.-")
_SYMBOL_OF = np.full(256, -1, np.int8)
for _number, _characters in enumerate(_SYMBOLS):
    _SYMBOL_OF[list(_characters)] = _number
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


@dataclass(frozen=True)
class Automaton:
    """``step[state, symbol]`` is the next state and ``cost[state, symbol]`` its log-probability; the last column ends."""

    step: np.ndarray
    cost: np.ndarray

    def log_likelihood(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-likelihood of each token ``symbols[start:start + length]``."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order))
        for position in range(int(lengths[0]) if len(order) else 0):
            active = int(np.searchsorted(-lengths, -position, side="left"))
            symbol = symbols[starts[:active] + position]
            total[:active] += self.cost[state[:active], symbol]
            state[:active] = self.step[state[:active], symbol]
        total += self.cost[state, -1]
        out = np.empty_like(total)
        out[order] = total
        return out


def infer_automaton(examples: list[bytes], confidence: float = 0.05) -> Automaton:
    """Merge compatible states of the examples' prefix tree (state merging with the Hoeffding bound)."""
    ends = len(_SYMBOLS)
    children: list[dict[int, int]] = [{}]
    counts = [[0] * (ends + 1)]
    for example in examples:
        node = 0
        for symbol in _SYMBOL_OF[list(example)].tolist():
            counts[node][symbol] += 1
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                counts.append([0] * (ends + 1))
            node = children[node][symbol]
        counts[node][ends] += 1
    margin = (0.5 * np.log(2 / confidence)) ** 0.5

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(counts[a]), sum(counts[b])
            if not n or not m:
                continue
            bound = margin * (n ** -0.5 + m ** -0.5)
            if any(abs(x / n - y / m) > bound for x, y in zip(counts[a], counts[b])):
                return False
            todo += [(children[a][s], children[b][s]) for s in children[b] if s in children[a]]
        return True

    def fold(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            counts[a] = [x + y for x, y in zip(counts[a], counts[b])]
            for symbol, child in children[b].items():
                if symbol in children[a]:
                    todo.append((children[a][symbol], child))
                else:
                    children[a][symbol] = child

    settled = [0]
    while True:
        border = sorted({(c, a, s) for a in settled for s, c in children[a].items() if c not in settled})
        if not border:
            break
        node, parent, symbol = border[0]
        target = next((s for s in settled if compatible(s, node)), None)
        if target is None:
            settled.append(node)
        else:
            children[parent][symbol] = target
            fold(target, node)
    number = {node: i for i, node in enumerate(settled)}
    seen = np.array([counts[node] for node in settled], np.float64)
    # Symbols never seen after a state keep a small probability and lead back to the start.
    step = np.array([[number[children[node].get(s, 0)] for s in range(ends)] for node in settled])
    return Automaton(step, np.log((seen + 0.05) / (seen.sum(1, keepdims=True) + 0.05 * (ends + 1))))


def learn_formats(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES,
                  ordinary: int = ORDINARY_EXAMPLES) -> dict[str, Automaton]:
    """An automaton per kind of credential that ``docs`` hold, and one for ordinary tokens.

    Learns from the ``examples`` distinct credentials of each kind whose hashes
    are lowest over all documents, and from about ``ordinary`` other tokens, the
    lowest of each group of hashes. The choice does not depend on how ``docs`` is
    partitioned. A kind without examples has no automaton.
    """
    share = -(-ordinary // ORDINARY_GROUPS)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                spans, (starts, ends) = _pattern_spans(data, offsets), _plain_tokens(data, offsets)
                free = ~_overlaps(starts, ends, spans)
                starts, ends = starts[free], ends[free]
                ranks, first = np.unique(_token_hash(data, starts, ends), return_index=True)
                lowest = np.concatenate([np.flatnonzero(ranks % ORDINARY_GROUPS == g)[:share] for g in range(ORDINARY_GROUPS)])
                chosen = [(LEARNED, a, b) for a, b in zip(starts[first[lowest]].tolist(), ends[first[lowest]].tolist())]
                chosen += [(KINDS[kind], start, end) for _, kind, _, _, start, end in spans]
                begins, stops = (np.array([c[i] for c in chosen], np.int64) for i in (1, 2))
                text = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[0] for c in chosen], pa.string()), pa.array(_token_hash(data, begins, stops)),
                     pa.array([text[a:b].decode("ascii") for _, a, b in chosen], pa.string())], ["kind", "rank", "token"])

    group = F.when(F.col("kind") == LEARNED, F.col("rank") % ORDINARY_GROUPS).otherwise(0)
    lowest = Window.partitionBy("kind", "group").orderBy("rank", "token")
    rows = (docs.select(text_col).mapInArrow(tokens, "kind string, rank long, token string").distinct()
            .withColumn("group", group).withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= max(share, examples))
            .where(F.col("place") <= F.when(F.col("kind") == LEARNED, share).otherwise(examples)).collect())
    by_kind = {kind: sorted(r.token.encode() for r in rows if r.kind == kind) for kind in (*KINDS, LEARNED)}
    return {kind: infer_automaton(own) for kind, own in by_kind.items() if own}


def secret_spans(text: Column, formats: dict[str, Automaton]) -> Column:
    """All secrets of ``text`` as an array of ``(kind, start, end)``, ordered by start and kind.

    Positions count code points; the end is exclusive. Spans of the fixed
    patterns come as they match, those of learned formats only where no pattern
    matches. Null and empty texts have an empty array.
    """
    credentials = [a for kind, a in formats.items() if kind != LEARNED]
    ordinary = formats.get(LEARNED)

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, _, data, offsets in text_chunks(texts):
            spans = _pattern_spans(data, offsets)
            starts, ends = _plain_tokens(data, offsets)
            if credentials and ordinary is not None and len(starts):
                symbols, lengths = _SYMBOL_OF[data], ends - starts
                best = np.max([a.log_likelihood(symbols, starts, lengths) for a in credentials], axis=0)
                likely = best - ordinary.log_likelihood(symbols, starts, lengths) >= LEAST_RATIO
                starts, ends = starts[likely], ends[likely]
                free = ~_overlaps(starts, ends, spans)
                owner = np.searchsorted(offsets, starts[free], side="right") - 1
                spans += [(d, len(KINDS), a, b, a, b) for d, a, b in zip(owner.tolist(), starts[free].tolist(), ends[free].tolist())]
            if spans:
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for doc, kind, start, end, _, _ in sorted(spans, key=lambda s: (s[0], s[2], s[1])):
                    first = points[offsets[doc]]
                    found[row + doc].append({"kind": (*KINDS, LEARNED)[kind], "start": int(points[start] - first), "end": int(points[end] - first)})
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span of ``secret_spans`` replaced by ``[secret]``; overlapping spans are one."""
    pieces = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, span: F.struct(
            F.when(span["start"] >= done["at"], F.concat(
                done["out"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit("[secret]")))
            .otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at")),
        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def _pattern_spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """(text, kind, start, end, credential start, credential end) of the fixed patterns, in bytes."""
    spans = []
    text = data.tobytes()
    signs = np.flatnonzero((data == 58) | (data == 61))  # every assignment has a colon or an equals sign
    for doc in np.unique(np.searchsorted(offsets, signs, side="right") - 1).tolist():
        for match in _ASSIGN.finditer(text, int(offsets[doc]), int(offsets[doc + 1])):
            if match.end(2) - match.start(2) >= 12:
                spans.append((doc, 0, match.start(), match.end(), match.start(2), match.end(2)))
    if b"AKIA" in text:
        for doc in range(len(offsets) - 1):
            for match in _ACCESS.finditer(text, int(offsets[doc]), int(offsets[doc + 1])):
                if match.end() - match.start() >= 18:
                    spans.append((doc, 1, match.start(), match.end(), match.start(), match.end()))
    starts, ends = _runs(_HEX[data], offsets, 16)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    spans += [(d, 2, a, b, a, b) for d, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist())]
    return spans


def _plain_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all tokens long enough to be judged by their format."""
    return _runs(_SYMBOL_OF[data] >= 0, offsets, LEAST_TOKEN)


def _runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values of at least ``least`` that stay within a text."""
    change = np.zeros(len(inside) + 1, bool)
    change[offsets] = True
    change[1:-1] |= inside[1:] != inside[:-1]
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    keep = inside[starts] & (ends - starts >= least) if len(starts) else np.zeros(0, bool)
    return starts[keep], ends[keep]


def _overlaps(starts: np.ndarray, ends: np.ndarray, spans: list[tuple]) -> np.ndarray:
    """Which tokens share a byte with one of the spans."""
    taken = np.array(sorted((s[2], s[3]) for s in spans), np.int64).reshape(-1, 2)
    reach = np.concatenate([[-1], np.maximum.accumulate(taken[:, 1])]) if len(taken) else np.array([-1])
    return reach[np.searchsorted(taken[:, 0], ends, side="left")] > starts


def _token_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each token from 0 to 2**63 - 1, the same wherever the token stands."""
    sums = prefix_hash(data)
    return (mixed((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts]) >> np.uint64(1)).astype(np.int64)
