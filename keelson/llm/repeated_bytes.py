"""Removal of long byte strings that occur more than once in a corpus.

1. Every string of ``SPAN`` bytes contains a gram picked by its content alone
   (``text.anchors``).  Grams that occur once cannot lie in a repeated string.
2. The bytes around each remaining gram go to the task that owns the gram.
   Two equal strings pick equal grams, so they always meet in one task.
3. There a suffix array brings equal strings next to each other, and the
   common prefixes of neighbours tell which strings are repeated.
4. The repeated strings of each text are merged into removed spans.

Defined results: a null text is empty, and loses nothing.  Repeated rows are
copies of each other, so texts of at least ``SPAN`` bytes are removed from all
of them.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.columns import adds
from keelson.llm.repeats import TEXT_KEY, batch, column, expand, keyed, repeated, with_text
from keelson.llm.storage import stored
from keelson.llm.suffix_array import common_prefixes, suffix_array
from keelson.llm.text import BYTE_VALUES, Hashes, anchors, pieces, releasing

SPAN = 200
GRAM = 32
REACH = SPAN - GRAM + 1
# Grams with more occurrences are divided among tasks by their offset in the string.
CROWD = 20_000
BLOCK_BYTES = 2 << 20


@releasing
def _find_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for held in batches:
        keys = [column(held, name) for name in TEXT_KEY]
        for piece in pieces(held.column("text")):
            long_enough = np.diff(piece.bounds) >= SPAN
            starts, ends = piece.bounds[:-1][long_enough], piece.bounds[1:][long_enough]
            change = np.zeros(len(piece.data) + 1, dtype=np.int8)
            change[starts] += 1
            change[ends - SPAN + 1] -= 1
            grams = Hashes(BYTE_VALUES[piece.data]).windows(GRAM)
            place, first, last = anchors(grams, np.cumsum(change, dtype=np.int8) > 0, REACH)
            text = np.searchsorted(piece.bounds, place, "right") - 1
            begin = piece.bounds[text]
            packed = (place - begin) << 16 | (place - first) << 8 | (last - first)  # both differences are below REACH
            yield batch(gram=grams[place].view(np.int64), text_a=keys[0][piece.first + text], text_b=keys[1][piece.first + text], packed=packed)


def _fragments(texts: DataFrame) -> DataFrame:
    """The bytes of all strings that picked a gram, in one row for each gram.

    Equal strings have their gram at the same offset.  So where a gram has a
    crowd of occurrences, its strings are divided by that offset, and if even
    single offsets are crowded, by their own content.
    """
    parts = F.expr("""flatten(transform(found, f -> transform(
        sequence((f.place - f.last) div f.step, (f.place - f.first) div f.step),
        part -> named_struct('gram', f.gram, 'part', part, 'step', f.step, 'many', f.many,
                             'first', greatest(f.first, f.place - (part + 1) * f.step + 1),
                             'last', least(f.last, f.place - part * f.step)))))""")
    cut = F.expr(f"""transform(parts, p -> named_struct('gram', p.gram, 'part', p.part, 'step', p.step, 'many', p.many,
        'first', cast(p.first as int), 'bytes', substring(cast(text as binary), cast(p.first + 1 as int), cast(p.last - p.first + {SPAN} as int))))""")
    rows = (texts.select(*TEXT_KEY, "text", parts.alias("parts")).select(*TEXT_KEY, F.explode(cut).alias("f")).select(*TEXT_KEY, "f.*"))
    share = F.when(F.col("step") == 1, F.pmod(F.xxhash64("bytes"), F.expr(f"many div {CROWD} + 1"))).otherwise(0)
    return rows.select(*TEXT_KEY, "first", "bytes", F.xxhash64("gram", "part", share).alias("meeting"))


def _judge(rows: pa.Table) -> pa.RecordBatch:
    """Spans of bytes that lie in a repeated string, for fragments that met in one task."""
    coded = rows.column("bytes").combine_chunks().dictionary_encode()
    owner, strings = coded.indices.to_numpy(), coded.dictionary
    bounds = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(strings.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts = np.zeros(len(data) + 1, dtype=np.int8)
    starts[bounds[:-1]] += 1
    starts[bounds[1:] - SPAN + 1] -= 1
    starts = np.cumsum(starts, dtype=np.int8)[:-1] > 0

    order = suffix_array(data, SPAN)
    order = order[starts[order]]
    same = common_prefixes(data, order, SPAN) >= SPAN
    twice = np.zeros(len(data), dtype=bool)
    twice[order[same]] = True
    twice[order[np.flatnonzero(same) - 1]] = True
    several = np.bincount(owner, minlength=len(strings)) > 1
    twice |= np.repeat(several, np.diff(bounds)) & starts

    edge = np.diff(np.concatenate([[0], twice.view(np.int8), [0]]))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + SPAN
    home = np.searchsorted(bounds, begins, "right") - 1
    runs = np.bincount(home, minlength=len(strings))
    row, turn = expand(runs[owner])
    run = (np.cumsum(runs) - runs)[owner[row]] + turn
    shift = column(rows, "first")[row] - bounds[owner[row]]
    return batch(**{name: column(rows, name)[row] for name in TEXT_KEY}, start=(begins[run] + shift).astype(np.int32), stop=(ends[run] + shift).astype(np.int32))


@releasing
def _judge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge rows sorted by ``meeting`` in blocks that keep each meeting whole."""
    held: pa.Table | None = None
    for fresh in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([fresh])]) if held else pa.Table.from_batches([fresh])
        if held.column("bytes").nbytes >= BLOCK_BYTES:
            meeting = column(held, "meeting")
            whole = int(np.searchsorted(meeting, meeting[-1], "left"))
            if whole:
                yield _judge(held.slice(0, whole))
                held = held.slice(whole)
    if held:
        yield _judge(held)


@releasing
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked spans out of each text."""
    for held in batches:
        removed, count, digest, kept = [], [], [], []
        for text, spans in zip(held.column("text").to_pylist(), held.column("spans")):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, spans.values.field("start").to_numpy(), 1)
            np.add.at(change, spans.values.field("stop").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            rest = data[~gone].tobytes()
            removed.append(int(gone.sum()))
            count.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            digest.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest.decode(errors="ignore"))
        yield batch(**{name: held.column(name) for name in TEXT_KEY}, n_removed=pa.array(removed, pa.int64()),
                    n_spans=pa.array(count, pa.int64()), kept_sha256=pa.array(digest, pa.string()), kept_text=pa.array(kept, pa.string()))


@adds("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document with what is left of its text.

    Adds n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and
    kept_text.  Where a cut goes through a character, its rest is left out of
    kept_text, but counts as kept bytes.
    """
    documents = keyed(docs)
    found = documents.mapInArrow(_find_grams, "gram long, text_a long, text_b long, packed long")
    place = F.shiftright("packed", 16).cast("int")
    first = place - F.expr("cast(packed div 256 % 256 as int)")
    grams = (repeated(found, F.xxhash64(*TEXT_KEY, place)).withColumns({"place": place, "first": first, "last": first + F.expr("cast(packed % 256 as int)")})
             .withColumn("step", F.expr(f"cast(greatest(1, least({REACH}, {REACH * CROWD} div many)) as int)")))
    texts = stored(with_text(documents, grams, "gram", "place", "first", "last", "step", "many"), compression="zstd")
    meetings = _fragments(texts).repartition("meeting").sortWithinPartitions("meeting")
    spans = (meetings.mapInArrow(_judge_blocks, "text_a long, text_b long, start int, stop int")
             .groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    cut = (texts.select(*TEXT_KEY, "text").join(spans, TEXT_KEY)
           .mapInArrow(_cut, "text_a long, text_b long, n_removed long, n_spans long, kept_sha256 string, kept_text string"))
    copied = (documents.filter(F.octet_length("text") >= SPAN).groupBy(*TEXT_KEY).count().filter("count > 1").select(*TEXT_KEY, F.lit(True).alias("copied")))
    changed = cut.join(copied, TEXT_KEY, "full")
    own = F.coalesce("text", F.lit(""))
    size = F.octet_length(own).cast("long")
    # The digest is taken before the join, which then moves texts only if they are asked for.
    whole = docs.withColumns({"n_bytes": size, "own_sha256": F.sha2(own, 256), "text_a": F.xxhash64(own), "text_b": F.xxhash64(F.lit("second"), own)})
    copy = F.col("copied").isNotNull()
    return (whole.join(changed, TEXT_KEY, "left")
            .withColumns({"n_removed": F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))),
                          "n_spans": F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long"),
                          "kept_sha256": F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "own_sha256")),
                          "kept_text": F.when(copy, "").otherwise(F.coalesce("kept_text", "text"))}))
