"""Toxicity scores from two Kneser-Ney models of word sequences, one per class.

One model learns from texts labelled toxic and one from ordinary texts. Each
counts the texts that hold a word or a pair of neighbouring words. Pairs seen
rarely back off to their words, and words to their spelling: every letter is
predicted from up to three letters before it, and letter sequences that a class
has not seen back off to continuation counts that both classes share.

Toxic texts are ordinary ones for the most part, so each of their words is taken
to come from the toxic model with a small chance and from the ordinary one
otherwise. The two log-likelihoods are compared per word, over the whole text
and over its most toxic passage, and both comparisons make up the score.

Counts of words and pairs grow with the corpus and stay in tables. Letters fall
into 31 classes, so the spelling part has at most ``32 ** 4`` entries and fits in
every executor's memory.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved, stored, text_slices

SYMBOLS = 32
ORDER = 4
DISCOUNT = 0.75
SEEN = 3  # toxic texts with an expression by which it is not yet known as toxic: near copies repeat chance words
TOXIC_SHARE = 0.02  # of the words of toxic texts that come from the toxic model
PASSAGE_WORDS = 16
LEXICON_ENTRIES = 4_000_000  # telling expressions sent to every executor (16 bytes each), at most; a longer list is joined
CHUNK_BYTES = 1 << 20  # of text worked on at once; its arrays take about a hundred times as much
EVIDENCE_STEP = 0.05  # width of the bins in which evidence is tallied for calibration

EVENT_COLUMNS = {
    "entry": pa.int64(), "word": pa.string(), "pair": pa.int64(), "before": pa.int64(), "last": pa.int64(),
    "toxic": pa.int64(), "ordinary": pa.int64(),
}


@cache
def symbol_table() -> np.ndarray:
    """The class of every code point: 0 for what is no letter, 1-26 for a-z in either case, 27-31 for other letters."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.int32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] == "L":
            table[code] = 27 + code % 5
    for first in "aA":
        table[ord(first) : ord(first) + 26] = np.arange(1, 27)
    return table


def letter_events(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Every letter and word end of ``texts``, in order.

    Returns the event's model entry, whether it ends a word, the position of
    the first event of each text, and the words in lower case.
    """
    lowered = [(t or "").lower() for t in texts]
    lengths = np.array([len(t) for t in lowered], dtype=np.int64)
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "replace"), dtype="<u4")
    symbol = symbol_table()[codes]
    words = np.where(symbol > 0, codes, np.uint32(ord(" "))).astype("<u4").tobytes().decode("utf-32-le").split()
    padded = np.concatenate((np.zeros(ORDER - 1, dtype=np.int32), symbol))
    before = [padded[ORDER - 1 - back : len(padded) - back].copy() for back in range(1, ORDER)]
    for nearer, farther in zip(before, before[1:]):
        farther[nearer == 0] = 0  # context ends where the word begins
    entry = symbol.copy()
    for power, context in enumerate(before, 1):
        entry += context * SYMBOLS**power
    event = (symbol > 0) | (before[0] > 0)
    text_start = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
    return entry[event], symbol[event] == 0, np.concatenate(([0], np.cumsum(event)))[text_start], words


def word_bounds(ends: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First event of every word, and the number of words of every text, from what ``letter_events`` returns."""
    starts = np.concatenate(([0], np.flatnonzero(ends) + 1))[:-1]
    return starts, np.diff(np.append(np.searchsorted(starts, text_start), len(starts)))


def expression_hashes(words: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of every word with the one before it; a text's first word has only its own."""
    coded = pa.array(words, pa.string()).dictionary_encode()
    distinct = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), dtype=np.uint64)
    single = distinct[coded.indices.to_numpy()] if words else np.zeros(0, dtype=np.uint64)
    before = np.roll(single, 1)
    pair = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) ^ single
    first = (np.cumsum(counts) - counts)[counts > 0]
    pair[first] = single[first]
    return single.view(np.int64), pair.view(np.int64)


def texts_holding(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every distinct key, and the number of texts that hold it."""
    _, place, key = np.unique(keys, return_index=True, return_inverse=True)
    texts = int(text.max(initial=0)) + 1
    return place, np.bincount(np.unique(key * texts + text) // texts, minlength=len(place))


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and whether they are toxic, from batches of ``packed`` and ``toxic``, in runs of about ``CHUNK_BYTES``."""
    texts, toxic, size = [], [], 0
    for batch in batches:
        for packed, label in zip(batch.column("packed"), batch.column("toxic").to_pylist()):
            text = zlib.decompress(packed.as_buffer()).decode()
            if texts and size + len(text) > CHUNK_BYTES:
                yield np.array(texts, dtype=object), np.array(toxic)
                texts, toxic, size = [], [], 0
            texts.append(text)
            toxic.append(label > 0)
            size += len(text)
    if texts:
        yield np.array(texts, dtype=object), np.array(toxic)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` the sorted array ``ordered`` holds."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def count_events(examples: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """Uses of letter sequences, and texts that hold each word and pair of words, in ``examples(packed, toxic)``.

    ``packed`` is a text compressed by zlib. Every row of the result has one of
    ``entry``, ``word`` and ``pair`` and counts it in ``toxic`` and
    ``ordinary`` texts. ``last`` is the hash of the word, or of a pair's last
    word, and ``before`` that of the word before it. Of the pairs in ordinary
    texts, those not in ``wanted`` (sorted hashes) are counted together.
    """

    def rows_of(size: int, label: int, held: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
        none = np.zeros(size, dtype=np.int64)
        columns |= {"toxic": pa.array(held if label else none), "ordinary": pa.array(none if label else held)}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, t)) for c, t in EVENT_COLUMNS.items()], list(EVENT_COLUMNS))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros((2, SYMBOLS**ORDER), dtype=np.int64)
        for texts, toxic in unpacked(batches):
            for label in (0, 1):
                entries, ends, text_start, words = letter_events(list(texts[toxic == label]))
                if not words:
                    continue
                uses[label] += np.bincount(entries, minlength=uses.shape[1])
                counts = word_bounds(ends, text_start)[1]
                text = np.repeat(np.arange(len(counts)), counts)
                single, pair = expression_hashes(words, counts)
                place, held = texts_holding(single, text)
                yield rows_of(len(place), label, held, word=pa.array([words[i] for i in place], pa.string()), last=pa.array(single[place]))
                inner = np.flatnonzero(pair != single)
                place, held = texts_holding(pair[inner], text[inner])
                place = inner[place]
                if wanted is not None and not label:
                    asked = among(pair[place], wanted.value)
                    yield rows_of(1, label, np.array([held[~asked].sum()]))
                    place, held = place[asked], held[asked]
                # Only pairs that toxic texts hold are ever weighed, so only those name their words.
                parts = {"before": pa.array(single[place - 1]), "last": pa.array(single[place])} if label else {}
                yield rows_of(len(place), label, held, pair=pa.array(pair[place]), **parts)
        for label in (0, 1):
            seen = np.flatnonzero(uses[label])
            yield rows_of(len(seen), label, uses[label, seen], entry=pa.array(seen))

    schema = "entry long, word string, pair long, before long, last long, toxic long, ordinary long"
    counted = examples.mapInArrow(per_partition, schema)
    return counted.groupBy("entry", "word", "pair").agg(*(F.max(c).alias(c) for c in ("before", "last")), *(F.sum(c).alias(c) for c in ("toxic", "ordinary")))


def known_events(counted: DataFrame) -> DataFrame:
    """The counts of all letter sequences and of the expressions that toxic texts know; others are summed up.

    ``kind`` is 0 for letters, 1 for words and 2 for pairs. One row per kind
    without a name holds the sums of all unknown expressions. ``toxic_spread``
    and ``ordinary_spread`` are the counts that discounting takes away; that of
    pairs in ordinary texts is not to be used, as not all are told apart.
    """
    kind = F.when(F.col("entry").isNotNull(), 0).when(F.col("word").isNotNull(), 1).otherwise(2)
    known = F.col("entry").isNotNull() | (F.col("toxic") > SEEN)
    names = [F.when(known, F.col(c)).alias(c) for c in ("entry", "word", "pair", "before", "last")]
    classes = ("toxic", "ordinary")
    return counted.groupBy(kind.alias("kind"), *names).agg(
        *(F.sum(c).alias(c) for c in classes), *(F.sum(F.least(F.col(c), F.lit(taken))).alias(f"{c}_spread") for c, taken in zip(classes, (SEEN, DISCOUNT)))
    )


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted probabilities of the last axis, the discount spread as ``lower`` says."""
    total = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    seen = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1)
    return np.where(total > 0, seen, lower)


def letter_chances(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-probability of every model entry, first in toxic and then in ordinary texts."""
    shape = (SYMBOLS,) * ORDER
    continuations = [(toxic + ordinary).reshape(shape)]
    while continuations[-1].ndim > 1:
        continuations.append((continuations[-1] > 0).sum(axis=0))
    shared = np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in reversed(continuations[1:]):
        shared = _interpolated(counts, shared)
    return np.stack([np.log(_interpolated(counts.reshape(shape), shared)).ravel() for counts in (toxic, ordinary)]).astype(np.float32)


def mixed(ratio: np.ndarray) -> np.ndarray:
    """Evidence of a word in a text that takes some of its words from the toxic model, from its log-likelihood ratio."""
    return np.log1p(TOXIC_SHARE * np.expm1(np.minimum(ratio, 30)))


def telling_expressions(known: DataFrame, chances: Broadcast) -> DataFrame:
    """``(expression, evidence)`` for words that say something else than their spelling, and pairs that say more than their last word.

    ``known`` is what ``known_events`` returns. Without texts of both classes
    there are no such expressions.
    """
    sums = ("toxic", "ordinary", "toxic_spread", "ordinary_spread")
    totals = {r.kind: np.array([r[c] for c in sums], dtype=float) for r in known.groupBy("kind").agg(*(F.sum(c).alias(c) for c in sums)).collect()}
    if 1 not in totals or not totals[1].all():
        return known.select(F.col("last").alias("expression"), F.lit(0.0).alias("evidence")).where(F.lit(False))
    total, spread = np.log(totals[1]).reshape(2, 2, 1)
    names = ["last", "in_toxic", "in_ordinary", "evidence", "spelled"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word", CHUNK_BYTES):
            entry, ends, text_start, _ = letter_events(part.column("word").to_pylist())
            spelled = np.add.reduceat(chances.value[:, entry].astype(np.float64), word_bounds(ends, text_start)[0], axis=1)
            held = np.stack([part.column(c).to_numpy() for c in ("toxic", "ordinary")])
            with np.errstate(divide="ignore"):  # a word that a class does not know has only its spelling there
                whole = np.logaddexp(np.log(np.maximum(held - [[SEEN], [DISCOUNT]], 0)), spread + spelled) - total
            columns = [*whole, mixed(whole[0] - whole[1]), mixed(spelled[0] - spelled[1])]
            yield pa.RecordBatch.from_arrays([part.column("last"), *map(pa.array, columns)], names)

    words = known.where("word IS NOT NULL").select("word", "last", "toxic", "ordinary")
    words = saved(words.mapInArrow(weigh, "last long, in_toxic double, in_ordinary double, evidence double, spelled double"))
    telling = words.where("abs(evidence - spelled) > 0.02").select(F.col("last").alias("expression"), "evidence")
    if 2 not in totals or not totals[2][:2].all():
        return telling
    rare = float(totals[2][2] / totals[2][0])  # share of rare pairs in toxic texts; ordinary ones leave as much to their words

    def share(name: str, place: int) -> Column:
        """Log-probability of a pair in one class, backing off to that of its two words."""
        apart = F.exp(F.col(f"in_{name}") + F.col(f"before_{name}")) * rare
        return F.log(F.greatest(F.greatest(F.col(name) - (DISCOUNT if place else SEEN), F.lit(0.0)) / float(totals[2][place]) + apart, F.lit(1e-300)))

    first = words.select(F.col("last").alias("before"), F.col("in_toxic").alias("before_toxic"), F.col("in_ordinary").alias("before_ordinary"))
    pairs = known.where("pair IS NOT NULL").select("pair", "before", "last", "toxic", "ordinary").join(words, "last").join(first, "before")
    ratio = share("toxic", 0) - share("ordinary", 1) - F.col("before_toxic") + F.col("before_ordinary")
    weighed = F.log1p(TOXIC_SHARE * F.expm1(F.least(ratio, F.lit(30.0))))
    pairs = pairs.select(F.col("pair").alias("expression"), weighed.alias("evidence"), F.col("evidence").alias("alone"))
    return telling.union(pairs.where("evidence > alone + 0.1").drop("alone"))


def word_evidence(texts: list[str | None], ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Evidence of every word of ``texts`` by its spelling, hashes of the word and its pair, and each text's number of words."""
    entry, ends, text_start, words = letter_events(texts)
    starts, counts = word_bounds(ends, text_start)
    spelled = np.add.reduceat(ratios[entry].astype(np.float64), starts) if words else np.zeros(0)
    return mixed(spelled), *expression_hashes(words, counts), counts


def look_up(evidence: np.ndarray, expressions: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``evidence``, replaced where the lexicon (sorted hashes and their evidence) holds the expression."""
    keys, values = lexicon
    found = among(expressions, keys)
    evidence = evidence.copy()
    evidence[found] = values[np.searchsorted(keys, expressions[found])]
    return evidence


def passage_numbers(counts: np.ndarray) -> np.ndarray:
    """For every word, the number of its passage within its text."""
    return (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) // PASSAGE_WORDS


def summed_up(evidence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence per word of each whole text and of its most toxic passage; 0 for a text without words."""
    whole, strongest = np.zeros(len(counts)), np.zeros(len(counts))
    some = counts > 0
    if some.any():
        first = (np.cumsum(counts) - counts)[some]
        whole[some] = np.add.reduceat(evidence, first) / counts[some]
        passage = passage_numbers(counts)
        begins = np.flatnonzero(np.diff(passage, prepend=-1) | np.isin(np.arange(len(passage)), first))
        sums = np.add.reduceat(evidence, begins) / PASSAGE_WORDS
        strongest[some] = np.maximum.reduceat(sums, np.searchsorted(begins, first))
    return whole, strongest


def fit_logistic(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Weights, the last one a constant, that turn rows of evidence into a probability, from tallies per row.

    Without examples of both classes the answer is the class that has some, and
    ordinary if neither has.
    """
    total = toxic + ordinary
    if not toxic.sum() or not ordinary.sum():
        return np.append(np.zeros(evidence.shape[1]), 10.0 if toxic.sum() else -10.0)
    centre = np.average(evidence, axis=0, weights=total)
    design = np.column_stack([evidence - centre, np.ones(len(evidence))])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (toxic - total * chance) - 0.1 * weights
        curvature = (design * (total * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights += step / max(1, np.abs(step).max())
    weights[-1] -= weights[:-1] @ centre
    return weights


def joined_evidence(words: DataFrame, telling: DataFrame) -> DataFrame:
    """``(id, text_hash, whole, strongest)`` of texts whose words are looked up by joins.

    ``words`` holds ``id``, ``text_hash`` and an array ``words`` of ``passage``,
    ``evidence``, ``word`` and ``pair``.
    """
    own = telling.select(F.col("expression").alias("word"), F.col("evidence").alias("of_word"))
    paired = telling.select(F.col("expression").alias("pair"), F.col("evidence").alias("of_pair"))
    each = words.dropDuplicates(["id", "text_hash"]).select("id", "text_hash", F.inline_outer("words"))
    found = each.join(own, "word", "left").join(paired, "pair", "left")
    passages = found.groupBy("id", "text_hash", "passage").agg(
        F.sum(F.coalesce("of_pair", "of_word", "evidence")).alias("sum"), F.count("evidence").alias("size")
    )
    mean = F.coalesce(F.try_divide(F.sum("sum"), F.sum("size")), F.lit(0.0))
    return passages.groupBy("id", "text_hash").agg(mean.alias("whole"), F.coalesce(F.max("sum") / PASSAGE_WORDS, F.lit(0.0)).alias("strongest"))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_ENTRIES
) -> DataFrame:
    """Score every document; the models learn from the rows of ``labels(id_col, toxic)``.

    Returns ``id_col``, ``text_hash`` (xxhash64 of the text, which tells rows of
    equal id apart), ``score`` (0 to 1, higher means toxic is likelier) and
    ``predicted`` (1 from a score of 0.5). A null, empty or wordless text has no
    evidence and scores low. Labels that are null or match no document are
    ignored; of several labels for one id, toxic wins. Other columns of either
    table are ignored. Up to ``lexicon_words`` telling words and pairs are looked
    up on the executors; more are joined, with the same scores.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    known = known.hint("merge")  # labels grow with the documents, so no size of them is sent to every executor

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            packed = [zlib.compress(text.encode(), 1) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])

    # Texts meet their labels in a shuffle, which they pass in compressed form.
    packed = rows.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text").mapInArrow(pack, f"id {id_type}, packed binary")
    labelled = stored(packed.join(known, "id").select("packed", "toxic"))
    # Only pairs that toxic texts know are ever weighed. If they fit, ordinary texts count no others.
    heard = saved(count_events(labelled.where("toxic > 0")).where(F.col("pair").isNotNull() & (F.col("toxic") > SEEN)).select("pair"))
    wanted = context.broadcast(np.sort(heard.toPandas()["pair"].to_numpy(np.int64))) if heard.count() <= lexicon_words else None
    counted = saved(known_events(count_events(labelled, wanted)))
    letters = counted.where("entry IS NOT NULL").select("entry", "toxic", "ordinary").toPandas()
    uses = np.zeros((2, SYMBOLS**ORDER))
    uses[:, letters["entry"].astype(int)] = letters[["toxic", "ordinary"]].to_numpy().T
    chances = context.broadcast(letter_chances(*uses))
    telling = saved(telling_expressions(counted, chances))
    looked_up = telling.count() <= lexicon_words
    entries = telling.orderBy("expression").toPandas() if looked_up else None
    lexicon = context.broadcast((entries["expression"].to_numpy(np.int64), entries["evidence"].to_numpy(float)) if looked_up else None)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = chances.value[0] - chances.value[1]
        for part in text_slices(batches, most=CHUNK_BYTES):
            evidence, single, pair, counts = word_evidence(part.column("text").to_pylist(), ratios)
            keys = [part.column("id"), part.column("text_hash")]
            if looked_up:
                evidence = look_up(look_up(evidence, single, lexicon.value), pair, lexicon.value)
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, summed_up(evidence, counts))], ["id", "text_hash", "whole", "strongest"])
            else:
                fields = {"passage": passage_numbers(counts), "evidence": evidence, "word": single, "pair": pair}
                each = pa.StructArray.from_arrays(list(map(pa.array, fields.values())), list(fields))
                offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                yield pa.RecordBatch.from_arrays([*keys, pa.ListArray.from_arrays(offsets, each)], ["id", "text_hash", "words"])

    result = f"id {id_type}, text_hash long, "
    if looked_up:
        evidence = rows.mapInArrow(per_batch, result + "whole double, strongest double")
    else:
        words = rows.mapInArrow(per_batch, result + "words array<struct<passage: long, evidence: double, word: long, pair: long>>")
        own = joined_evidence(words, telling).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "whole", "strongest")
        same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
        evidence = rows.select("id", "text_hash").join(own, same).drop("_id", "_hash")
    # Evidence spans several orders of magnitude. Rounding makes sums alike in whatever order they were made.
    measures = ("whole", "strongest")
    evidence = saved(evidence.select("id", "text_hash", *(F.round(F.log(F.col(c) + 0.05), 6).alias(c) for c in measures)))
    tally = (
        evidence.join(known, "id")
        .groupBy(*(F.round(F.col(c) / EVIDENCE_STEP).alias(c) for c in measures))
        .agg(F.sum((F.col("toxic") > 0).cast("double")).alias("toxic"), F.sum((F.col("toxic") <= 0).cast("double")).alias("ordinary"))
        .toPandas()
    )
    weights = fit_logistic(tally[list(measures)].to_numpy(float) * EVIDENCE_STEP, *(tally[c].to_numpy(float) for c in ("toxic", "ordinary")))
    sums = F.lit(float(weights[-1]))
    for weight, measure in zip(weights, measures):
        sums += F.col(measure) * float(weight)
    score = 1 / (1 + F.exp(-sums))
    return evidence.select(F.col("id").alias(id_col), "text_hash", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
