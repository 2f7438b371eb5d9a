"""How the word use of each source differs from that of the others.

1. Each task counts the terms of whole documents, many texts at a time: for every
   language, source and term the number of documents and of occurrences.  A task
   with many terms hands out what it has and starts again, so its memory is bounded.
2. Counts of the same term are added.  Terms of few documents are left out.
3. The added counts give smoothed shares in whole steps of a billionth, and
   from them squared differences in whole numbers: all sums are exact.

Defined results: a null text, language or source counts as an empty one.
Sources without terms take part with equal shares.  In a language without kept
terms, all differences are 0 and no terms are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.llm.text import LOWER, Piece, find_words, pieces, releasing
from keelson.operators.sizing import broadcast_if_small

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
SHARES = 1_000_000_000
# Counts that one task holds before it hands them out, and how many at once.
HELD_CELLS = 400_000
BATCH_CELLS = 20_000
# Groups of language and source that are sent to all tasks; more are joined.
MOST_SENT_GROUPS = 100_000
# Letters and all characters beyond ASCII; in UTF-8 these are the bytes from 0x80.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True

_CELLS = "lang string, source string, term string, docs long, count long"


def _count(piece: Piece, langs: pa.DictionaryArray, sources: pa.DictionaryArray) -> pa.Table:
    """``_CELLS`` of the texts of a piece, each of the language and source at its place."""
    words = find_words(piece.data, piece.bounds, LETTERS)
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = LOWER[piece.data[LETTERS[piece.data]]]
    terms = pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
    known = len(terms.dictionary)
    used, counts = np.unique(words.texts() * known + terms.indices.to_numpy(), return_counts=True)
    texts, numbers = np.divmod(used, max(known, 1))
    groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    cells, places, docs = np.unique(groups[texts] * known + numbers, return_inverse=True, return_counts=True)
    totals = np.zeros(len(cells), np.int64)
    np.add.at(totals, places, counts)
    groups, numbers = np.divmod(cells, max(known, 1))
    return pa.table({"lang": langs.dictionary.take(pa.array(groups // len(sources.dictionary))), "source": sources.dictionary.take(pa.array(groups % len(sources.dictionary))),
                     "term": terms.dictionary.take(pa.array(numbers)).cast(pa.string()), "docs": docs, "count": totals})


def _add_cells(held: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    added = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("docs", "sum"), ("count", "sum")])
    return added.select([*keys, "docs_sum", "count_sum"]).rename_columns([*keys, "docs", "count"])


@releasing
def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_CELLS`` of a partition's documents."""
    held: list[pa.Table] = []
    for batch in batches:
        langs, sources = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        for piece in pieces(batch.column("text")):
            held.append(_count(piece, langs.slice(piece.first, len(piece)), sources.slice(piece.first, len(piece))))
            if sum(map(len, held)) > 2 * HELD_CELLS:
                held = [_add_cells(held)]
                if len(held[0]) > HELD_CELLS:
                    yield from held.pop().to_batches(max_chunksize=BATCH_CELLS)
    if held:
        yield from _add_cells(held).to_batches(max_chunksize=BATCH_CELLS)


def term_uses(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``docs`` and ``counts``, a map from each source to its occurrences."""
    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    return (texts.mapInArrow(_fold, _CELLS).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "count"))).alias("counts")))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share of a term in billionths, rounded down."""
    whole = [value.cast("decimal(20,0)") for value in (count + 1, total + terms)]
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * whole[0], whole[1])


def _difference(one: Column, other: Column) -> Column:
    return F.call_function("div", (one - other) * (one - other), other)


@releasing
def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, the differences summed over a partition's terms."""
    totals: dict[str, np.ndarray] = {}
    for held in batches:
        langs = held.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = held.column("shares").filter(pa.array(langs.indices.to_numpy() == number))
            shares = rows.flatten().to_numpy().reshape(len(rows), -1)
            total = totals.setdefault(lang, np.zeros((shares.shape[1], shares.shape[1]), dtype=np.int64))
            for place in range(shares.shape[1]):
                total[place] += ((shares[:, place, None] - shares)**2 // shares).sum(axis=0)
    for lang, total in totals.items():
        for place, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(row), pa.string()), "one": np.full(len(row), place, dtype=np.int32),
                                              "other": np.arange(len(row), dtype=np.int32), "value": row})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """What sets each source of a language apart.

    Part ``pair`` has the summed difference from each other source of the
    language, part ``term`` the terms that the source uses more than its
    language does, at most 200 of them.
    """
    uses = stored(term_uses(docs).filter(F.col("docs") >= LEAST_DOCUMENTS))
    counted = uses.select("lang", F.explode("counts").alias("source", "count")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
                    .join(counted, ["lang", "source"], "left").fillna(0, ["total"]))
    langs = (groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("all"))
             .join(uses.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"))

    known = uses.join(broadcast_if_small(langs, MOST_SENT_GROUPS, bound=groups), "lang")
    counts = F.transform("sources", lambda group: F.coalesce(F.col("counts")[group["source"]], F.lit(0).cast("long")))
    shares = F.zip_with("counts", "sources", lambda count, group: _share(count, group["total"], F.col("terms")))
    used = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    known = (known.withColumn("counts", counts).withColumns({"shares": shares, "usual": _share(used, F.col("all"), F.col("terms"))}))

    summed = (known.select("lang", "shares").mapInArrow(_add_up, "lang string, one int, other int, value long")
              .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("one", "group"))
             .select("lang", "one", F.col("group.source").alias("source"), F.posexplode("sources").alias("other", "group")).filter("one <> other")
             .join(summed, ["lang", "one", "other"], "left").select("lang", "source", F.col("group.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    terms = (known.select("lang", "term", "usual", F.inline(F.arrays_zip(F.col("sources.source").alias("source"), "counts", "shares")))
             .filter("counts > 0 and shares > usual").select("lang", "source", F.col("term").alias("item"), _difference(F.col("shares"), F.col("usual")).alias("value")))
    return _ranked(pairs, "pair").union(_ranked(terms, "term").filter(F.col("rank") <= MOST_TERMS))
