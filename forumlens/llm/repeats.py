"""Passages that repeat across documents, found with suffix arrays.

Every string of ``least`` bytes has an anchor: the position in it where a hash
of the next few bytes is smallest. Equal strings have equal anchors, so all
copies of a string meet in the task that its anchor names.

1. Tasks exchange anchor hashes only and learn which occur in several documents.
2. Around those anchors, the bytes of all strings that they stand for are sent.
3. Each task sorts the suffixes it got and scans the common-prefix lengths with
   a stack. That yields the tree of intervals that share a prefix. An interval
   whose suffixes follow different bytes is a maximal repeat, and all suffixes
   in it are occurrences.

What is equal within a few megabytes of text is settled there, so a line that a
third of all documents hold reaches a task once for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.words import mixed, powers, prefix_hash, ranges, text_chunks

#: Bytes whose hash decides where a string's anchor is.
ANCHOR_BYTES = 24
#: Bytes of text for which there is one task that compares anchors and suffixes.
TEXT_PER_TASK = 3 << 20
#: Bytes of text whose anchors are found together; their hashes fit in a core's cache.
CACHED_BYTES = 1 << 17
#: Bytes of text whose anchors a task holds at once; equal ones among them are settled there.
HELD_BYTES = 6 << 20

_PACKED = "task long, ids binary, owner binary, number binary, length binary, content binary"


def without_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Cut from every document what smaller-numbered documents hold too.

    A byte goes if it lies in a string of ``least`` UTF-8 bytes that also starts
    in a document with a smaller ``doc_id``, judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` of the bytes that stay.

    Null and empty texts have no bytes. Rows that repeat an id are one document
    to each other, so they do not cut one another. Rows with a null id lose
    nothing and cut nothing.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Both joins below deal the same rows out by id, so Spark shuffles the texts once.
    known = docs.where("doc_id is not null")
    spans = _repeated_spans(known, least, size // TEXT_PER_TASK + 1)
    cut = known.join(spans, "doc_id", "left").union(docs.where("doc_id is null").select("doc_id", "text", F.lit(None), F.lit(None)))
    kept = F.arrow_udf(_cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    return cut.select("doc_id", kept("text", "starts", "ends").alias("kept")).select("doc_id", "kept.*")


def _repeated_spans(docs: DataFrame, least: int, tasks: int) -> DataFrame:
    """``doc_id, starts, ends`` of the passages to cut; they may overlap."""
    shared = (docs.mapInArrow(_anchors_by_task(least, tasks), _PACKED)
              .groupBy("task").applyInArrow(_shared_anchors, "doc_id long, anchors array<int>")
              .groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))
    return (docs.join(shared, "doc_id").mapInArrow(_passages_by_task(least, tasks), _PACKED)
            .groupBy("task").applyInArrow(_repeats(least), "doc_id long, starts array<long>, ends array<long>")
            .groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends")))


def _anchors(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Per anchor its hash, its text, and the first and last start of the strings it stands for."""
    count = len(data) - least + 1
    if count <= 0:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
    width = min(ANCHOR_BYTES, least)
    grams = mixed((sums[width:] - sums[:-width]) * inverse[:len(data) - width + 1])
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    bits = np.uint64(32)
    lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    window, reach = least - width + 1, 1
    while 2 * reach <= window:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < window:
        lowest = np.minimum(lowest[:len(lowest) - window + reach], lowest[window - reach:])
    chosen = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.maximum(offsets[:-1], offsets[1:] - least + 1), 1)
    np.add.at(edges, offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(edges)[:count] == 0)
    chosen = chosen[starts]
    first = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(starts) != 1))[:len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    owner = np.searchsorted(offsets, starts[first], side="right") - 1
    return grams[chosen[first]], owner, starts[first], starts[last]


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``HELD_BYTES`` of text; a longer text is a run of its own."""
    for batch in batches:
        for row, end, _, _ in text_chunks(batch.column("text"), HELD_BYTES):
            yield batch.slice(row, end - row)


def _anchors_by_task(least: int, tasks: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            ids = batch.column("doc_id").to_numpy()
            found = [(code, row + owner) for row, _, data, offsets in text_chunks(batch.column("text"), CACHED_BYTES)
                     for code, owner, _, _ in [_anchors(data, offsets, least)]]
            code, owner = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
            number = _position_in_group(owner)
            same = _groups(code)
            again = _in_several(same, ids[owner])
            first = np.zeros(len(code), bool)
            first[same.order[same.begin]] = True
            yield from _packed(ids, (code >> np.uint64(32)).astype(np.int64) % tasks, first | ~again, again, owner, number,
                               np.zeros(len(code), np.int64), lambda rows: (code[rows] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes())

    return send


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Anchors whose hash several documents have, as their numbers in each document."""
    doc, number, _, content = _unpacked(table)
    if table.column("task")[0].as_py() >= 0:
        shared = _in_several(_groups(np.frombuffer(b"".join(content), np.uint32)), doc)
        doc, number = doc[shared], number[shared]
    return pa.table(_lists(doc, anchors=number.astype(np.int32)))


def _passages_by_task(least: int, tasks: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held(batches):
            ids, shared = batch.column("doc_id").to_numpy(), batch.column("anchors")
            texts, found, reached = [], [], 0
            for row, end, data, offsets in text_chunks(batch.column("text"), CACHED_BYTES):
                code, owner, first, last = _anchors(data, offsets, least)
                number = _position_in_group(owner)
                begin = np.searchsorted(owner, np.arange(end - row))
                wanted = np.zeros(len(code), bool)
                part = shared.slice(row, end - row)
                wanted[part.flatten().to_numpy() + np.repeat(begin, np.array(part.value_lengths()))] = True
                code, owner, first, last = code[wanted], owner[wanted], first[wanted], last[wanted] + least
                sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
                same = mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
                found.append((code, row + owner, first - offsets[owner], reached + first, last - first, same))
                texts.append(data.tobytes())
                reached += len(data)
            if not found:
                continue
            code, owner, start, first, length, same = (np.concatenate(c) for c in zip(*found))
            # Of equal passages in this batch only those of the smallest document are sent; the others are repeats.
            doc, same, text = ids[owner], _groups(same), b"".join(texts)
            repeat = doc > np.minimum.reduceat(doc[same.order], same.begin)[same.run] if len(doc) else np.zeros(0, bool)
            yield from _packed(ids, (code >> np.uint64(32)).astype(np.int64) % tasks, ~repeat, repeat, owner, start, length,
                               lambda rows: b"".join(text[a:b] for a, b in zip(first[rows].tolist(), (first + length)[rows].tolist())))

    return send


def _repeats(least: int):
    """Occurrences of maximal repeats, but for those in the smallest document that has the repeat."""

    def find(table: pa.Table) -> pa.Table:
        doc, start, length, content = _unpacked(table)
        if table.column("task")[0].as_py() < 0:
            return pa.table(_lists(doc, starts=start, ends=start + length))
        data = np.frombuffer(b"".join(content), np.uint8)
        begin = np.cumsum(length) - length
        suffix, sizes = ranges(begin, begin + length - least + 1)
        passage = np.repeat(np.arange(len(doc)), sizes)
        left = np.where(suffix == begin[passage], 256, data[suffix - 1].astype(np.int64))
        # Only strings that several documents hold and that do not all follow one byte can begin a maximal repeat.
        sums, inverse = prefix_hash(data), powers(len(data) + 1)[1]
        strings = _groups((sums[suffix + least] - sums[suffix]) * inverse[suffix])
        useful = _in_several(strings, doc[passage]) & (_in_several(strings, left) | _with_any(strings, left == 256))
        suffix, passage, left = suffix[useful], passage[useful], left[useful]
        order, depth = suffix_array(data, suffix, begin[passage] + length[passage] - suffix)
        suffix, passage, left = suffix[order], passage[order], left[order]
        depth, low, high = maximal_repeats(depth, left, least)
        own = doc[passage]
        smallest = np.minimum.reduceat(np.append(own, 0), np.column_stack([low, high]).ravel())[::2] if len(low) else low
        rows, sizes = ranges(low, high)
        late = own[rows] > np.repeat(smallest, sizes)
        rows, depth = rows[late], np.repeat(depth, sizes)[late]
        at = start[passage[rows]] + suffix[rows] - begin[passage[rows]]
        return pa.table(_lists(own[rows], starts=at, ends=at + depth))

    return find


def suffix_array(data: np.ndarray, suffix: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``data[suffix:suffix + length]``, and the common prefix of each with the one before it."""
    words = -(-int(length.max(initial=1)) // 8)
    padded = np.append(data, np.zeros(8 * words + 8, np.uint8))
    # Eight bytes from every position as one number, and masks that keep the first 0 to 8 of them.
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    masks = np.array([2**64 - 2 ** (64 - 8 * kept) for kept in range(9)], np.uint64)
    text = np.empty((words, len(suffix)), np.uint64)
    for i in range(words):
        text[i] = eight[np.minimum(suffix + 8 * i, len(eight) - 1)] & masks[np.clip(length - 8 * i, 0, 8)]
    order = np.lexsort(text[::-1]) if len(suffix) else np.empty(0, np.int64)
    text, length = text[:, order].T.astype(">u8").view(np.uint8), length[order]
    common = np.zeros(len(order), np.int64)
    if len(order) > 1:
        differs = text[1:] != text[:-1]
        common[1:] = np.where(differs.any(1), differs.argmax(1), 8 * words)
        common[1:] = np.minimum(common[1:], np.minimum(length[1:], length[:-1]))
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix length and bounds of all suffix intervals that share ``least`` bytes or more and cannot grow to the left.

    ``common`` has the prefix that each suffix shares with the one before it;
    ``left`` has the byte before each suffix, 256 where nothing is known of it.
    """
    found, stack = [], []
    for i, depth in enumerate([*common.tolist(), 0]):
        low = i - 1
        while stack and stack[-1][0] > depth:
            top, low = stack.pop()
            found.append((top, low, i))
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, low))
    depth, low, high = np.array(found, np.int64).reshape(-1, 3).T
    changes = np.concatenate([[0, 0], np.cumsum(left[1:] != left[:-1])])
    unknown = np.concatenate([[0], np.cumsum(left == 256)])
    diverse = (changes[high] > changes[low + 1]) | (unknown[high] > unknown[low])
    return depth[diverse], low[diverse], high[diverse]


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Sizes and digest of every text without its repeated passages."""
    out = []
    for row, end, data, offsets in text_chunks(texts):
        change = np.zeros(len(data) + 1, np.int64)
        for column, step in ((starts, 1), (ends, -1)):
            part = column.slice(row, end - row)
            owner = np.repeat(np.arange(end - row), np.array(part.value_lengths().fill_null(0)))
            np.add.at(change, part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + offsets[owner], step)
        gone = np.cumsum(change)[:-1] > 0
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = gone[a:b]
            removed = int(own.sum())
            runs = int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if removed else 0
            kept = data[a:b][~own] if removed else data[a:b]
            out.append({"n_bytes": b - a, "n_removed": removed, "n_spans": runs, "kept_sha256": hashlib.sha256(kept.tobytes()).hexdigest()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


class Groups(NamedTuple):
    """Rows by key: an order that sorts them, where each run of equal keys begins in it, and the run of every row."""

    order: np.ndarray
    begin: np.ndarray
    run: np.ndarray


def _groups(keys: np.ndarray, kind: str | None = None) -> Groups:
    """Group rows by ``keys``; with the kind ``stable``, rows keep their order within a group."""
    order = np.argsort(keys, kind=kind)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    run = np.empty(len(keys), np.int64)
    run[order] = np.cumsum(new) - 1
    return Groups(order, np.flatnonzero(new), run)


def _in_several(groups: Groups, values: np.ndarray) -> np.ndarray:
    """For each row whether the rows of its group have more than one value."""
    if not len(values):
        return np.zeros(0, bool)
    values = values[groups.order]
    return (np.minimum.reduceat(values, groups.begin) != np.maximum.reduceat(values, groups.begin))[groups.run]


def _with_any(groups: Groups, marks: np.ndarray) -> np.ndarray:
    """For each row whether any row of its group is marked."""
    if not len(marks):
        return np.zeros(0, bool)
    return np.logical_or.reduceat(marks[groups.order], groups.begin)[groups.run]


def _position_in_group(owner: np.ndarray) -> np.ndarray:
    """Place of each row among those of its owner; ``owner`` is sorted."""
    return np.arange(len(owner)) - np.searchsorted(owner, owner)


def _lists(doc: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Columns with a row per document and its values in lists."""
    order, begin, _ = _groups(doc, "stable")
    offsets = pa.array(np.append(begin, len(doc)), pa.int32())
    return {"doc_id": pa.array(doc[order][begin])} | {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in columns.items()}


def _squeezed(content: bytes) -> bytes:
    """Compressed content after its size in 8 bytes."""
    return len(content).to_bytes(8, "little") + pa.compress(content, codec="zstd", asbytes=True)


def _restored(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), codec="zstd", asbytes=True)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane: the mostly empty high ones take no room once compressed."""
    return _squeezed(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(_restored(planes), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _packed(ids: np.ndarray, task: np.ndarray, ask: np.ndarray, settled: np.ndarray, owner: np.ndarray, number: np.ndarray,
            length: np.ndarray, content) -> Iterator[pa.RecordBatch]:
    """One row per task with everything for it; settled rows go to tasks below 0, which only pass them on."""
    rows = []
    for chosen, away in ((ask, False), (settled, True)):
        picked = np.flatnonzero(chosen)
        order, begin, _ = _groups(task[picked], "stable")
        for part in np.split(picked[order], begin[1:]) if len(picked) else []:
            docs, place = np.unique(owner[part], return_inverse=True)
            rows.append((int(task[part[0]]) if not away else -1 - int(task[part[0]]), _planes(ids[docs]), _planes(place), _planes(number[part]),
                         _planes(length[part]), _squeezed(b"" if away else content(part))))
    names = ["task", "ids", "owner", "number", "length", "content"]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Document, number and length of every row sent to one task, and the contents."""
    parts = [(_numbers(ids)[_numbers(owner)], _numbers(number), _numbers(length))
             for ids, owner, number, length in zip(*(table.column(c).to_pylist() for c in ("ids", "owner", "number", "length")))]
    doc, number, length = (np.concatenate(p) for p in zip(*parts))
    return doc, number, length, [_restored(c) for c in table.column("content").to_pylist()]
