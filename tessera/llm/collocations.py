"""Phrases whose words occur together more often than their parts would by chance.

Every slice of the corpus becomes count transducers: automata that read a phrase word by word, with the number of its
occurrences as the weight of the state it leads to. They are built from the slice's sorted n-grams, as an n-gram only adds
the states that it doesn't share with the one before. Transducers are cut and united by ranges of first words, adding up
the weights. The counts of a phrase's parts come from joining its cuts with the united weights.

A phrase can only be frequent if its words, and its pairs of neighbouring words, are. So words are counted first, then the
hashes of pairs of frequent words, and only runs of frequent pairs become transducers. Both tests use filters of fixed size,
which may let a rare phrase through to be counted but never hold a frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow_text import byte_class, distinct_pieces, runs, slices_by_bytes, text_bytes
from tessera.llm.decontamination import FILTER_BITS, LOWER, fingerprint_filter
from tessera.session import materialize

BREAKS = byte_class(b".,;:!?\n\x0b\x0c\r")
WORD_BYTES = ~(BREAKS | byte_class(b" \t"))
# Transducers are united in ranges of about this many words of the corpus, and first words with more occurrences in parts by
# second word, so that no range outgrows a task. Small corpora have MIN_RANGES. Past MAX_RANGES the ranges grow instead,
# which bounds the list of very common words.
RANGE_WORDS = 4_000_000
MIN_RANGES, MAX_RANGES = 1 << 6, 1 << 20
SALTS = 64
# Pairs are counted by the first 34 bits of their hash: in as many ranges as the first twelve give, each with a table of
# counters that has the same size for every corpus.
RANGE_BITS, SLOT_BITS = 12, 22


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two; the order matters."""
    total = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def hashed(texts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) for t in texts.to_pylist()], np.uint64)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.view(np.int64) % FILTER_BITS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of a batch of texts as codes, with their language and whether the next word is in the same piece of text."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = text_bytes(rows.column("text"))
        data = LOWER[data]
        inside = WORD_BYTES[data]
        starts, ends = runs(inside, offsets)
        self.words, self.code = distinct_pieces(data[inside], ends - starts)
        text = np.repeat(np.arange(rows.num_rows), np.diff(np.searchsorted(starts, offsets)))
        langs = rows.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[text]
        piece = np.cumsum(BREAKS[data], dtype=np.int32)[starts] if len(starts) else starts
        self.linked = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])

    def hashes(self) -> np.ndarray:
        """A hash for each word, which depends on its language."""
        if not len(self.code):
            return np.empty(0, np.uint64)
        return mixed(hashed(self.langs)[self.lang], hashed(self.words)[self.code])


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, its occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "text"):
                text = Words(rows)
                key, n = np.unique(text.lang.astype(np.int64) * len(text.words) + text.code, return_counts=True)
                lang, code = np.divmod(key, max(1, len(text.words)))
                yield pa.RecordBatch.from_arrays(
                    [text.langs.take(pa.array(lang)), text.words.take(pa.array(code)).cast(pa.large_string()).cast(pa.string()), pa.array(n)],
                    names=["lang", "word", "n"],
                )

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_filter(words: DataFrame) -> np.ndarray:
    """A bit for each word (columns ``lang`` and ``words``), however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = mixed(hashed(batch.column("lang")), hashed(batch.column("words")))
            yield pa.RecordBatch.from_arrays([pa.array(total.view(np.int64))], names=["print"])

    return fingerprint_filter(words.select("lang", "words").mapInArrow(run, "print long"))


def pair_slots(hashes: np.ndarray) -> np.ndarray:
    """The counter of every pair of neighbours among words with these hashes."""
    return mixed(hashes[:-1], hashes[1:]) >> np.uint64(64 - RANGE_BITS - SLOT_BITS)


def pair_filter(docs: DataFrame, allowed, least: int) -> np.ndarray:
    """A bit for each pair of ``allowed`` words with at least ``least`` occurrences, and for pairs that share its counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "text"):
                text = Words(rows)
                hashes = text.hashes()
                known = passes(allowed.value, hashes)
                slots = np.sort(pair_slots(hashes)[text.linked & known[1:] & known[:-1]])
                ends = np.searchsorted(slots, np.arange(1, (1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(SLOT_BITS))
                held = np.flatnonzero(np.diff(ends, prepend=0))
                offsets = pa.array(np.concatenate([[0], ends[held]]).astype(np.int32))
                within = (slots & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(within))], names=["range", "slots"]
                )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros(1 << SLOT_BITS, np.int64)

        def frequent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array((now << SLOT_BITS) + np.flatnonzero(counts >= least))], names=["print"])

        for batch in batches:
            lists = batch.column("slots")
            offsets, slots = lists.offsets.to_numpy(), lists.values.to_numpy()
            ranges = batch.column("range").to_numpy()
            edges = np.flatnonzero(np.diff(ranges, prepend=-1)).tolist()
            for first, last in zip(edges, [*edges[1:], len(ranges)]):
                if now is not None and now != ranges[first]:
                    yield frequent()
                    counts[:] = 0
                now = int(ranges[first])
                slot, n = np.unique(slots[offsets[first] : offsets[last]], return_counts=True)
                counts[slot] += n
        if now is not None:
            yield frequent()

    pairs = docs.mapInArrow(count, "range int, slots array<int>")
    return fingerprint_filter(pairs.repartition("range").sortWithinPartitions("range").mapInArrow(total, "print long"))


def slice_transducers(docs: DataFrame, longest: int, allowed, parts, ranges: int) -> DataFrame:
    """Count transducers of every slice of ``docs``, one row for each language and range of first words.

    ``depth``, ``word`` and ``weight`` list the states, each followed by those that it leads to. ``allowed`` is the
    broadcast filter of pairs of words; ``parts`` are the broadcast very common first words of each language, with the
    number of parts they are dealt to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch, "text"):
                yield from build(Words(rows))

    def build(text: Words) -> Iterator[pa.RecordBatch]:
        hashes = text.hashes()
        linked = text.linked & passes(allowed.value, pair_slots(hashes))
        at = np.flatnonzero(linked)
        if not len(at):
            return
        # The n-grams from each word on, as long as the links hold; -1 where they end.
        linked = np.concatenate([linked, np.zeros(longest, bool)])
        code = np.concatenate([text.code, np.full(longest, -1)]).astype(np.int32)
        grams = np.full((len(at), longest), -1, np.int32)
        grams[:, 0], alive = code[at], np.ones(len(at), bool)
        for i in range(1, longest):
            alive &= linked[at + i - 1]
            grams[:, i] = np.where(alive, code[at + i], -1)
        lang = text.lang[at].astype(np.int32)
        part = np.zeros(len(at), np.int32)
        for i, name in enumerate(text.langs.to_pylist()):
            if name in parts.value:
                words, counts = parts.value[name]
                place = pc.fill_null(pc.index_in(text.words, words), len(words)).to_numpy()[grams[:, 0]]
                own = np.flatnonzero((lang == i) & (place < len(words)))
                part[own] = hashes[at[own] + 1] % counts[place[own]]
        own = (mixed(hashes[at], part.astype(np.uint64)) % np.uint64(ranges)).astype(np.int32)
        key = np.column_stack([own, lang, grams])
        key = key[np.lexsort(key.T[::-1])]
        # A state is new where the n-gram differs from the one before at its depth or above.
        new = np.ones(key.shape, bool)
        np.logical_or.accumulate(key[1:] != key[:-1], axis=1, out=new[1:])
        held = key[:, 2:] >= 0
        states = new[:, 2:] & held
        weight = np.zeros(states.shape, np.int64)
        for i in range(longest):
            first = np.flatnonzero(states[:, i])
            weight[first, i] = np.add.reduceat(held[:, i].astype(np.int64), first) if len(first) else 0
        rows = np.flatnonzero(new[:, 1])
        sizes = np.add.reduceat(states.sum(axis=1), rows)
        offsets = pa.array(np.concatenate([[0], sizes.cumsum()]).astype(np.int32))
        depth = np.broadcast_to(np.arange(1, longest + 1, dtype=np.int8), states.shape)[states]
        words = text.words.take(pa.array(key[:, 2:][states])).cast(pa.large_string()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [text.langs.take(pa.array(key[rows, 1])), pa.array(key[rows, 0]), pa.ListArray.from_arrays(offsets, pa.array(depth)),
             pa.ListArray.from_arrays(offsets, words), pa.ListArray.from_arrays(offsets, pa.array(weight[states]))],
            names=["lang", "range", "depth", "word", "weight"],
        )

    return docs.mapInArrow(run, "lang string, range int, depth array<tinyint>, word array<string>, weight array<long>")


def unite(held: list[pa.RecordBatch], least: int) -> list[pa.RecordBatch]:
    """The phrases of all transducers in ``held`` whose weights add up to ``least`` or more, a batch for each length."""
    table = pa.Table.from_batches(held)
    column = lambda name: table.column(name).combine_chunks()
    langs, lists = column("lang").dictionary_encode(), column("depth")
    depth = lists.flatten().to_numpy()
    words = column("word").flatten().dictionary_encode()
    code, weight = words.indices.to_numpy().astype(np.int64), column("weight").flatten().to_numpy()
    # The state that leads to each state; a language stands for the first one.
    state = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()))
    langs, phrases = langs.dictionary, None
    where, out = np.arange(len(depth)), []
    for level in range(1, int(depth.max(initial=0)) + 1):
        at = np.flatnonzero(depth == level)
        if level > 1:
            above = np.maximum.accumulate(np.where(depth == level - 1, where, -1))[at]
            state[at] = state[above]
            at = at[state[at] >= 0]
        step, own = np.unique(state[at] * len(words.dictionary) + code[at], return_inverse=True)
        total = np.zeros(len(step), np.int64)
        np.add.at(total, own, weight[at])
        # States below a rare one are rare too, so only frequent ones are followed.
        kept = np.flatnonzero(total >= least)
        place = np.full(len(step), -1)
        place[kept] = np.arange(len(kept))
        state[depth == level] = -1
        state[at] = place[own]
        before, word = np.divmod(step[kept], max(1, len(words.dictionary)))
        last, langs = words.dictionary.take(pa.array(word)), langs.take(pa.array(before))
        phrases = last if phrases is None else pc.binary_join_element_wise(phrases.take(pa.array(before)), last, " ")
        if level > 1:
            out.append(pa.record_batch([langs, phrases, pa.array(np.full(len(kept), level, np.int32)), pa.array(total[kept])], names=["lang", "words", "size", "n"]))
    return out


def united(transducers: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``size`` and ``n`` of all phrases with at least ``least`` occurrences, united range by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ranges = batch.column("range").to_numpy()
            edges = np.flatnonzero(np.diff(ranges)) + 1
            for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(ranges)]):
                if held and first < last and held[-1].column("range")[0].as_py() != ranges[first]:
                    yield from unite(held, least)
                    held = []
                if first < last:
                    held.append(batch.slice(first, last - first))
        if held:
            yield from unite(held, least)

    return transducers.repartition("range").sortWithinPartitions("range").mapInArrow(run, "lang string, words string, size int, n long")


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` occurrences or more, and the number of words by language.

    ``docs`` has the columns ``lang`` and ``text``. Phrases come as ``lang``, ``words`` (joined by spaces), ``size``, ``n``.
    """
    spark = docs.sparkSession
    every = materialize(word_counts(docs), spark, "words")
    totals = materialize(every.groupBy("lang").agg(F.sum("n").alias("total")), spark, "totals")
    found = every.where(F.col("n") >= least).select("lang", F.col("word").alias("words"), F.lit(1).alias("size"), "n")
    corpus = totals.agg(F.sum("total")).first()[0] or 0
    part = max(RANGE_WORDS, corpus // MAX_RANGES)
    common: dict[str, dict[bytes, int]] = {}
    for r in found.where(F.col("n") > part).toLocalIterator():
        common.setdefault(r.lang, {})[r.words.encode()] = -(-r.n // part)
    parts = {lang: (pa.array(list(own), pa.large_binary()), np.array(list(own.values()), np.uint64)) for lang, own in common.items()}
    parts = spark.sparkContext.broadcast(parts)
    words = spark.sparkContext.broadcast(word_filter(found))
    pairs = spark.sparkContext.broadcast(pair_filter(docs, words, least))
    shards = materialize(slice_transducers(docs, longest, pairs, parts, max(MIN_RANGES, corpus // part)), spark, "transducers")
    return found.union(materialize(united(shards, least), spark, "phrases")), totals


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 5, least: int = 100,
    top: int = 2000, absorbed: int = 100,
) -> DataFrame:
    r"""The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z), split at ``.,;:!?`` and line ends, and at spaces and tabs into words. ``a`` counts the
    occurrences of a phrase of 2 to ``longest`` words, at least ``least``; ``l`` and ``r`` those of the parts at the cut
    that explains it best; ``n`` is the number of words of the language. The score is ``1000 a n / (l r)``, rounded down.
    A phrase is left out if a longer one holds it in at least ``absorbed`` percent of its occurrences.
    Null languages count as ``und``, null and empty texts have no words, repeated rows count each time, and an empty table
    gives an empty result. Other columns play no part.
    """
    named = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found, totals = phrase_counts(named, longest, least)
    phrases = found.where("size > 1").select("lang", F.col("words").alias("phrase"), "size", F.col("n").alias("a"))
    parts = found.select("lang", "words", "n")
    word = F.split("phrase", " ")
    piece = lambda start, length: F.array_join(F.slice(word, start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": piece(F.lit(1), F.col("k")), "rest": piece(F.col("k") + 1, F.col("size") - F.col("k"))})
    cuts = cuts.join(parts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(38,0)") if isinstance(c, str) else F.lit(c).cast("decimal(38,0)")
    cuts = cuts.withColumns({"over": exact(1000) * exact("a") * exact("total"), "under": exact("l") * exact("r")})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "total")
    scored = scored.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", F.col("total").alias("n"), "cut.*")

    inner = phrases.where("size > 2").select(
        "lang", F.col("a").alias("longer"),
        F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: F.array_join(F.slice(word, start, length), " "))))).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    return best_of_each(free, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def best_of_each(rows: DataFrame, key: str, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each key with their ``rank``; the first of each of ``SALTS`` shares are found before."""
    shares = Window.partitionBy(key, "salt").orderBy(*order)
    ahead = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
