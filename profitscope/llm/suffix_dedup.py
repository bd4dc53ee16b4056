"""Removing passages that an earlier document already has, found with suffix arrays.

A passage is any ``SPAN`` bytes. Neighbouring windows of that length whose least
inner gram hash (their anchor) is the same form a run, and runs go to partitions
by their anchor, so equal windows always meet. Three steps, in one plan:

1. Runs meet as two hashes, of anchor and content. Whole copies of an earlier
   run are settled; runs whose anchor has no other content match nothing.
2. The rest, runs that overlap in part at most, meet with their text. Each
   partition is cut into shards of bounded size. A shard's suffix array comes
   from Larsson-Sadakane refinement and its common prefixes from Kasai's
   method; suffixes that share ``SPAN`` bytes are neighbours there. An anchor
   that goes on in the next shard is merged by binary search in the shards before.
3. The windows found are cut out of their documents.

Copies within a batch are settled there, so a passage that many documents
share reaches a partition once a batch, not once a document.

Where such a passage ends, the text differs in every document but the anchor
doesn't. Runs of these common anchors are split into single windows, which meet
by their own hash: they spread over all partitions and need no suffix array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitscope.llm.tables import documents, with_plain_names
from profitscope.llm.text_arrays import blocks, gram_hashes, mixed, ragged, span_hashes, text_bytes
from profitscope.sources.checkpoints import materialise

SPAN = 50
GRAM = 20
#: Windows in one run at most; longer runs, as in periodic text, are split.
RUN = 64
#: Bytes of a shard, which keep its arrays within some 100 MB. Below 2^21 - 1, two ranks and a position fit into one 64-bit sort key.
SHARD = 1 << 19
#: Runs of different content from which on an anchor is common, and how many of them a sample of the documents should show.
COMMON = 1 << 12
_SEEN = 64
#: Common anchors that are split at most, the commonest first; any other has less than a millionth of all runs.
_MOST_COMMON = 1 << 20
_RUNS = np.dtype([("start", "<i4"), ("count", "u1"), ("anchor", "<u4")])
#: Anchor and content of a run, 48 bits each, sent as six numbers of 16 bits.
_KEY = np.dtype(("<u2", (6,)))
_NO_ID = (1 << 63) - 1


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, anchor."""
    n = len(data) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width = gram_hashes(data, GRAM), 1
    while 2 * width <= SPAN - GRAM + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = SPAN - GRAM + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    inside = np.ones(n, bool)
    for back in range(1, SPAN):
        last = offsets[1:] - back
        inside[last[(last >= offsets[:-1]) & (last < n)]] = False
    changes = np.ones(n + 1, bool)
    changes[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(changes)
    starts, counts = edges[:-1], np.diff(edges)
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    pieces = -(-counts // RUN)
    first = np.repeat(starts, pieces) + RUN * ragged(np.zeros(len(pieces), np.int64), pieces)
    counts = np.minimum(np.repeat(starts + counts, pieces) - first, RUN)
    return first, counts, least[first] & np.uint64((1 << 48) - 1)


def _deal(part: np.ndarray, columns: dict[str, np.ndarray], sizes: np.ndarray | None = None, data: np.ndarray | None = None) -> pa.RecordBatch:
    """One row a partition, holding its records as binary columns; ``data`` has ``sizes`` bytes a record."""
    order = np.argsort(part, kind="stable")
    heads = np.flatnonzero(np.diff(part[order], prepend=-1))
    bounds = np.append(heads, len(part))
    arrays = [pa.array(part[order][heads].astype(np.int32))]
    for values in columns.values():
        held = np.ascontiguousarray(values[order] if len(values) else values)  # a column may be left out
        width = held.nbytes // len(order)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(held)]))
    if data is not None:
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        text = data[ragged((np.cumsum(sizes) - sizes)[order], sizes[order])]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(ends[bounds].astype(np.int32)), pa.py_buffer(text)]))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns, *(["data"] if data is not None else [])])


def _gathered(batches: Iterator[pa.RecordBatch], columns: dict[str, np.dtype]) -> list[np.ndarray] | None:
    """All records of a partition, as one array a column."""
    held = [[text_bytes(batch[name])[0].tobytes() for name in columns] for batch in batches if batch.num_rows]
    return [np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*held, strict=True), columns.values(), strict=True)] if held else None


def _by_document(ids: np.ndarray, records: np.ndarray, name: str) -> pa.RecordBatch:
    """One row a document, with its records in a binary column."""
    order = np.argsort(ids, kind="stable")
    ids, records = ids[order], np.ascontiguousarray(records[order])
    heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    ends = (np.append(heads, len(ids)) * records.itemsize).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(ids[heads]), pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(ends), pa.py_buffer(records)])], ["id", name])


def _first_of_equal(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each record: the smallest id among those of equal key, and how many they are."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(heads, len(keys)))
    least, number = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    least[order], number[order] = np.repeat(np.minimum.reduceat(ids[order], heads), sizes), np.repeat(sizes, sizes)
    return least, number


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes that runs of windows cover, as pairs of 32-bit numbers in one of 64."""
    return np.ascontiguousarray(np.stack([starts, starts + counts + (SPAN - 1)], axis=1).astype(np.int32)).view(np.int64).ravel()


def common_anchors(docs: DataFrame, text: str = "text", common: int = COMMON) -> np.ndarray:
    """The low 32 bits of anchors with about ``common`` runs of different content or more, in order.

    Estimated from a sample: which anchors are split decides where windows meet, not what is found.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                data, offsets = text_bytes(block)
                first, counts, anchors = anchor_runs(data, offsets)
                distinct = np.unique(span_hashes(data, first, first + counts + SPAN - 1), return_index=True)[1]
                found, times = np.unique(_low(anchors[distinct]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], ["anchor", "n"])

    share = min(1.0, _SEEN / common)
    some = docs.select(F.col(text).alias("text")).where(F.octet_length("text") >= SPAN)
    some = some.sample(share, 1) if share < 1 else some
    found = some.mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= common * share)
    return np.sort(found.orderBy(F.desc("n")).limit(_MOST_COMMON).toPandas()["anchor"].to_numpy().astype(np.uint32))


def _low(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64((1 << 32) - 1)).astype(np.uint32)


def split_common(data: np.ndarray, first: np.ndarray, counts: np.ndarray, anchors: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs, with those of ``common`` anchors as single windows whose anchors are their own hashes."""
    split = np.isin(_low(anchors), common)
    if not split.any():
        return first, counts, anchors
    windows = ragged(first[split], counts[split])
    # The upper 48 bits; with the lower 48 as content, all 64 are compared.
    own = span_hashes(data, windows, windows + SPAN) >> np.uint64(16)
    return tuple(np.concatenate(x) for x in ((first[~split], windows), (counts[~split], np.ones(len(windows), np.int64)), (anchors[~split], own)))


def _identity(rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whose a record is: its row's number, or its id where records go without numbers because ids are unique."""
    return rows if len(rows) else ids


def _row_numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch["row"].to_numpy() if "row" in batch.schema.names else np.zeros(0, np.int64)


def _send_runs(parts: int, common: Broadcast):
    """Step 1: all runs to their anchor's partition; those settled within the batch to one of their document's."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, all_ids, all_rows = 0, batch["id"].to_numpy(), _row_numbers(batch)
            for block in blocks(batch["text"]):
                data, offsets = text_bytes(block)
                first, counts, anchors = split_common(data, *anchor_runs(data, offsets), common.value)
                row = np.searchsorted(offsets, first, "right") - 1
                ids, rows = all_ids[done : done + len(block)][row], all_rows[done : done + len(block)]
                rows = rows[row] if len(rows) else rows
                done += len(block)
                if not len(first):
                    continue
                content = span_hashes(data, first, first + counts + SPAN - 1)
                settled = _first_of_equal(content, ids)[0] < ids
                part = np.where(settled, mixed(_identity(rows, ids).view(np.uint64)), anchors) % np.uint64(parts)
                keys = np.concatenate([x.view("<u2").reshape(-1, 4)[:, :3] for x in (anchors, content)], axis=1)
                yield _deal(part.astype(np.int64), {"keys": keys, "ids": ids, "rows": rows, "starts": (first - offsets[row]).astype(np.int32), "counts": counts.astype(np.uint8), "settled": settled.astype(np.uint8)})

    return send


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1, in a partition: the spans of settled runs, and the runs whose anchor has several contents, by document."""
    records = _gathered(batches, {"keys": _KEY, "ids": np.int64, "rows": np.int64, "starts": np.int32, "counts": np.uint8, "settled": np.uint8})
    if records is None:
        return
    keys, ids, rows, starts, counts, settled = records
    owners = _identity(rows, ids)
    anchors, content = (keys[:, k : k + 3].astype(np.uint64) @ np.array([1, 1 << 16, 1 << 32], np.uint64) for k in (0, 3))
    settled, rivals = settled.astype(bool), np.zeros(0, np.int64)
    left = np.flatnonzero(~settled)
    if len(left):
        both = mixed(anchors) + content
        settled[left] = _first_of_equal(both[left], ids[left])[0] < ids[left]
        left = left[~settled[left]]
        texts = left[np.unique(both[left], return_index=True)[1]]
        several = np.unique(anchors[texts][_first_of_equal(anchors[texts], ids[texts])[1] > 1])
        rivals = left[np.isin(anchors[left], several)]
    runs = np.empty(len(rivals), _RUNS)
    runs["start"], runs["count"], runs["anchor"] = starts[rivals], counts[rivals], anchors[rivals] & np.uint64((1 << 32) - 1)
    for name, other, of, values in (("spans", "runs", owners[settled], _spans(starts[settled], counts[settled].astype(np.int64))), ("runs", "spans", owners[rivals], runs)):
        found = _by_document(of, values, name)
        columns = {"id": found["id"], name: found[name], other: pa.nulls(found.num_rows, pa.binary())}
        yield pa.RecordBatch.from_pydict({k: columns[k] for k in ("id", "spans", "runs")})


def _send_text(parts: int):
    """Step 2: the text of runs that may overlap others in part, to their anchor's partition."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, all_ids, all_rows, found = 0, batch["id"].to_numpy(), _row_numbers(batch), batch["found"].to_pylist()
            for block in blocks(batch["text"]):
                data, offsets = text_bytes(block)
                own = [np.frombuffer(b"".join(x["runs"] for x in rows if x["runs"]), _RUNS) for rows in found[done : done + len(block)]]
                row = np.repeat(np.arange(len(block)), [len(x) for x in own])
                runs, ids, rows = np.concatenate(own), all_ids[done : done + len(block)][row], all_rows[done : done + len(block)]
                rows = rows[row] if len(rows) else rows
                done += len(block)
                first, sizes = offsets[row] + runs["start"], runs["count"].astype(np.int64) + SPAN - 1
                if len(runs):
                    yield _deal((runs["anchor"] % np.uint32(parts)).astype(np.int64), {"anchors": runs["anchor"], "ids": ids, "rows": rows, "starts": runs["start"], "counts": runs["count"]}, sizes, data[ragged(first, sizes)])

    return send


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (below 2^21 - 1 bytes) in the order of their first ``depth`` bytes or more.

    Larsson-Sadakane: a suffix's rank is the place of its group's head. Each round doubles the sorted
    depth by ordering the groups that still have several members by the rank of what follows.
    """
    n, width = len(text), np.uint64(21)
    padded = np.append(text, np.zeros(5, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(5):
        key = (key << np.uint64(8)) | padded[k : n + k]
    key = np.sort((key << width) | np.arange(n, dtype=np.uint64))
    low = (np.uint64(1) << width) - np.uint64(1)
    suffixes, rank, slots, sorted_to = (key & low).astype(np.int64), np.zeros(n + 1, np.uint64), np.arange(n), 5
    order, group = suffixes, key >> width
    while True:
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(heads, len(group)))
        rank[order] = np.repeat(slots[heads], sizes) + 1
        several = np.repeat(sizes > 1, sizes)
        slots, order = slots[several], order[several]
        if sorted_to >= depth or not len(order):
            return suffixes
        after = rank[np.minimum(order + sorted_to, n)]
        key = np.sort((rank[order] << (width + width)) | (after << width) | order.astype(np.uint64))
        order, group = (key & low).astype(np.int64), key >> width
        suffixes[slots] = order
        sorted_to *= 2


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix shares with the one before it in the suffix array.

    Kasai's method: from one position to the next the common prefix shrinks by one byte at most, as long as
    the two suffixes keep their order (those that agree beyond the sorted depth may not). The chains of
    positions from each of ``starts`` (the first is 0) to the next are walked side by side.
    """
    n = len(text)
    before, place = np.full(n, n), np.full(n + 2, n)
    before[suffixes[1:]] = suffixes[:-1]
    place[suffixes] = np.arange(n)
    padded = np.append(text, np.zeros(most + 1, np.uint8)).astype(np.int16)
    padded[n:] = -1 - np.arange(most + 1)
    ends = np.append(starts[1:], n)
    shared, at, held, number = np.zeros(n, np.int64), starts.copy(), np.zeros(len(starts), np.int64), np.arange(len(starts))
    while len(number):
        known, other = held[number], before[at]
        growing = np.flatnonzero(other < n)
        known[other == n] = 0
        while len(growing):
            growing = growing[known[growing] < most]
            same = padded[np.minimum(at[growing] + known[growing], n + most)] == padded[np.minimum(other[growing] + known[growing], n + most)]
            growing = growing[same & (at[growing] + known[growing] < n)]
            known[growing] += 1
        shared[at] = known
        held[number] = np.where(place[other + 1] < place[at + 1], np.maximum(known - 1, 0), 0)
        at = at + 1
        going = at < ends[number]
        number, at = number[going], at[going]
    return shared[suffixes]


def _window_strings(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(text[at[:, None] + np.arange(SPAN)]).view(f"S{SPAN}").ravel()


def seen_before(text: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, ids: np.ndarray, shard: int = SHARD) -> np.ndarray:
    """For each byte of the runs' text: whether a window starts there that also starts in a document of smaller id.

    The runs are ordered by anchor and then by id; ``sizes`` are their bytes.
    """
    found, begins = np.zeros(len(text), bool), np.cumsum(sizes) - sizes
    earlier: list[tuple[np.ndarray, np.ndarray]] = []  # of the anchor that the last shard ended with
    last_anchor, run = None, 0
    while run < len(sizes):
        stop = max(run + 1, int(np.searchsorted(begins + sizes, begins[run] + shard, "right")))
        low, high = begins[run], begins[stop - 1] + sizes[stop - 1]
        part, starts = text[low:high], begins[run:stop] - low
        suffixes = suffix_array(part, SPAN)
        group = np.cumsum(common_prefixes(part, suffixes, starts, SPAN) < SPAN)
        owner = np.repeat(np.arange(run, stop), sizes[run:stop])
        is_window = np.arange(len(part)) <= (begins + sizes - low - SPAN)[owner]
        keep = is_window[suffixes]
        at, group = suffixes[keep], group[keep]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(ids[owner[at]], heads)
        found[low + at] = ids[owner[at]] > np.repeat(least, np.diff(np.append(heads, len(at))))
        if anchors[run] == last_anchor:
            mine = at[anchors[owner[at]] == last_anchor]
            strings = _window_strings(part, mine)
            for windows, smallest in earlier:
                place = np.minimum(np.searchsorted(windows, strings), len(windows) - 1)
                found[low + mine] |= (windows[place] == strings) & (smallest[place] < ids[owner[mine]])
        if anchors[stop - 1] != last_anchor:
            earlier = []
        last_anchor = anchors[stop - 1]
        if stop < len(sizes) and anchors[stop] == last_anchor:
            some = anchors[owner[at[heads]]] == last_anchor
            earlier.append((_window_strings(part, at[heads][some]), least[some]))
        run = stop
    return found


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 2, in a partition: the spans to remove, by document."""
    records = _gathered(batches, {"anchors": np.uint32, "ids": np.int64, "rows": np.int64, "starts": np.int32, "counts": np.uint8, "data": np.uint8})
    if records is None:
        return
    anchors, ids, rows, starts, counts, text = records
    order, sizes = np.lexsort((ids, anchors)), counts.astype(np.int64) + SPAN - 1
    text = text[ragged((np.cumsum(sizes) - sizes)[order], sizes[order])]
    owners = _identity(rows, ids)[order]
    anchors, ids, starts, sizes = anchors[order], ids[order], starts[order], sizes[order]
    found = np.flatnonzero(seen_before(text, sizes, anchors, ids))
    begins = np.cumsum(sizes) - sizes
    run = np.searchsorted(begins, found, "right") - 1
    head = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(run, prepend=-1) != 0))
    if len(head):
        yield _by_document(owners[run[head]], _spans(found[head] - begins[run[head]] + starts[run[head]], np.diff(np.append(head, len(found)))), "spans")


def _merged(spans: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that some spans cover together."""
    pairs = np.frombuffer(b"".join(spans or []), np.int32).reshape(-1, 2)
    if not len(pairs):
        return pairs[:, 0], pairs[:, 1]
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    heads = np.flatnonzero(np.append(True, pairs[1:, 0] > reach[:-1]))
    return pairs[heads, 0], reach[np.append(heads[1:], len(pairs)) - 1]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """Add ``_spans`` (array of binary) to the documents: the bytes that an earlier document has too.

    Every ``SPAN``-byte string is judged on the input: it goes if it also starts in a document of smaller key.
    Rows that share a key don't count as earlier than each other; rows without a key come last.
    """
    parts, columns = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.columns
    order = F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID))
    identity, number = order, []
    if not docs.groupBy(order.alias("id")).count().where("count > 1").isEmpty():
        # Keys don't tell rows apart. Their numbers are stored, so that a row has the same one each time it is read.
        docs = materialise(docs.withColumn("_row", F.monotonically_increasing_id()))
        identity, number = F.col("_row"), [F.col("_id").alias("row")]
    records = "part int, {} binary, ids binary, rows binary, starts binary, counts binary, {} binary"
    keyed = docs.withColumn("_id", identity).select(order.alias("id"), *number, F.col(text).alias("text")).where(F.octet_length("text") >= SPAN)
    split = docs.sparkSession.sparkContext.broadcast(common_anchors(docs, text, common))
    sent = keyed.mapInArrow(_send_runs(parts, split), records.format("keys", "settled")).repartitionById(parts, "part")
    found = sent.mapInArrow(_settle_runs, "id long, spans binary, runs binary").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("spans", "runs")).alias("_found"))
    dealt = docs.select(identity.alias("_id"), *columns).repartition(parts, "_id").join(found, "_id", "left")
    # All columns go along, so that this branch and the result read the same exchanges.
    others = [F.col(name).alias(f"_{k}") for k, name in enumerate(columns) if name != text]
    rivals = dealt.where(F.exists("_found", lambda x: x["runs"].isNotNull())).select(order.alias("id"), *number, F.col(text).alias("text"), F.col("_found").alias("found"), *others)
    texts = rivals.mapInArrow(_send_text(parts), records.format("anchors", "data")).repartitionById(parts, "part")
    windows = texts.mapInArrow(_find_windows, "id long, spans binary").groupBy(F.col("id").alias("_id")).agg(F.collect_list("spans").alias("_windows"))
    settled = F.transform(F.filter("_found", lambda x: x["spans"].isNotNull()), lambda x: x["spans"])
    none = F.array().cast("array<binary>")
    return dealt.join(windows, "_id", "left").withColumn("_spans", F.concat(F.coalesce(settled, none), F.coalesce("_windows", none))).drop("_id", "_found", "_windows")


def removal(text: str = "text", spans: str = "_spans"):
    """A struct column: n_bytes, n_removed, n_spans, kept_sha256 and the kept text, less characters cut in two."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        raw, rows = memoryview(data.tobytes()), []
        for a, b, found in zip(offsets[:-1], offsets[1:], spans.to_pylist(), strict=True):
            starts, ends = _merged(found)
            own, edges = raw[a:b], [0, *np.stack([starts, ends], axis=1).ravel().tolist(), b - a]
            kept = b"".join(own[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True))
            rows.append((b - a, b - a - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # Called non-deterministic so that a filter on the result doesn't cut every text a second time.
    cut_once = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string").asNondeterministic()
    return cut_once(F.col(text), F.col(spans))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document, and the digest of what stays."""
    found = repeated_spans(documents(spark, folder).select("doc_id", "text")).select("doc_id", removal().alias("r"))
    return found.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept_sha256")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that an earlier one has; those of which nothing is left go."""
    plain = with_plain_names(docs, "doc_id", "text", "n_chars")
    cut = repeated_spans(plain).withColumn("_cut", removal()).where("_cut.n_removed = 0 or _cut.kept <> ''")
    changed = F.col("_cut.n_removed") > 0
    text = F.when(changed, F.col("_cut.kept")).otherwise(F.col("text"))
    values = {"text": text, "n_chars": F.when(changed, F.length("_cut.kept").cast("long")).otherwise(F.col("n_chars"))}
    return cut.select(*[values.get(name, F.col(name)) for name in plain.columns]).toDF(*docs.columns)
