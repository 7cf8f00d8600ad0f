"""Language identification: spans of one language in mixed text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import read_table
from paddock.llm.tokenizing import blocks

#: Labelled documents of one language a model learns from, about. More add nothing to its tables.
TRAINING_DOCUMENTS = 20_000

#: Hashed runs of two and three letters that a model tells apart.
FEATURES = 2**15

#: What a change of language inside a text must gain, in natural log units.
SWITCH_PENALTY = 12.0

#: First code points of script ranges, in order; a word's script is its first letter's.
SCRIPTS = {
    "latin": 0x0, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600,
    "indic": 0x900, "thai": 0xE00, "other": 0xE80, "georgian": 0x10A0, "hangul_letters": 0x1100,
    "ethiopic": 0x1200, "latin_more": 0x1E00, "greek_more": 0x1F00, "symbols": 0x2000, "kana": 0x3040,
    "han": 0x3100, "yi": 0xA000, "hangul": 0xAC00, "compatibility": 0xF900,
}
_SCRIPT_STARTS = np.array(list(SCRIPTS.values()))


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter runs per language, and the scripts each uses."""

    languages: list[str]
    features: np.ndarray  # FEATURES x languages
    scripts: np.ndarray  # scripts x languages, whether the language uses the script
    usual: int  # the most frequent language, for texts nothing else speaks for


def _words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of a block that hold a letter, each text's words as indices
    into them, and how many each text has."""
    split = [text.lower().split() for text in texts]
    distinct = [w for w in set().union(*split) if any(map(str.isalpha, w))]
    index = dict(zip(distinct, range(len(distinct))))
    known = [[index[w] for w in words if w in index] for words in split]
    return (distinct, np.array([i for words in known for i in words], dtype=np.int64),
            np.array([len(words) for words in known], dtype=np.int64))


def _letter_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pairs and triples of letters of each word, and the word each belongs to."""
    text = " ".join(["", *words, ""])
    letters = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    owner = np.cumsum(letters == 32) - 1
    pairs = letters[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + letters[2:]
    inside = letters[1:-1] != 32  # a triple's middle letter is in the word
    runs = np.concatenate([pairs[:-1], triples[inside]])
    runs = ((runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 15)
    # A pair belongs to the word of its second letter unless that is a space.
    owners = np.concatenate([owner[:-2], owner[1:-1][inside]])
    kept = owners < len(words)
    return runs[kept].astype(np.int64), owners[kept]


def _scripts(words: list[str]) -> np.ndarray:
    first = [ord(next(filter(str.isalpha, w))) for w in words]
    return np.searchsorted(_SCRIPT_STARTS, np.array(first, dtype=np.int64), side="right") - 1


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count letter runs and scripts per language over (text, lang).

    Learns from about TRAINING_DOCUMENTS documents of each language, drawn by a
    hash of their text, so that a rare language is learned beside frequent ones in
    a table of any size. Rows without text or language are left out. Only the
    counts, whose number the model's size bounds, reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", "lang", F.pmod(F.xxhash64("text"), F.lit(10**6)).alias("draw"))
    # The least draw is always in, or a language of a few often repeated texts could be missed.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"), F.min("draw").alias("least"))
    drawn = F.col("draw") * F.col("documents") < TRAINING_DOCUMENTS * 10**6
    labelled = (labelled.join(F.broadcast(sizes), "lang").where(drawn | (F.col("draw") == F.col("least")))
                .select("text", "lang"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            for lang in sorted(set(langs)):
                total = np.zeros(FEATURES + len(SCRIPTS) + 1, dtype=np.int64)
                own = [t for t, of in zip(texts, langs) if of == lang]
                for block in blocks(own):
                    words, at, _ = _words(block)
                    if len(words):
                        uses = np.bincount(at, minlength=len(words))
                        runs, owner = _letter_runs(words)
                        total[:FEATURES] += np.bincount(runs, uses[owner], FEATURES).astype(np.int64)
                        total[FEATURES:-1] += np.bincount(_scripts(words), uses, len(SCRIPTS)).astype(np.int64)
                total[-1] = len(own)
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found), pa.array(total[found])],
                    ["lang", "feature", "n"])

    counts = (labelled.mapInArrow(counted, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((FEATURES + len(SCRIPTS) + 1, len(languages)))
    table[counts["feature"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    runs, scripts = table[:FEATURES] + 0.5, table[FEATURES:-1]
    return LanguageModel(languages, np.log(runs / runs.sum(axis=0)).astype(np.float32),
                         scripts > 0.001 * scripts.sum(axis=0),
                         int(table[-1].argmax()) if languages else 0)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-likelihoods of each word per language, less the word's best.

    Only languages that use the word's script are candidates; a word in a script
    that none uses speaks for none.
    """
    runs, owner = _letter_runs(words)
    scores = np.stack([np.bincount(owner, column[runs], len(words)) for column in model.features.T], axis=1)
    candidates = model.scripts[_scripts(words)]
    scores = np.where(candidates, scores, -np.inf)
    best = scores.max(axis=1, keepdims=True)
    return np.where(candidates.any(axis=1, keepdims=True),
                    np.maximum(scores - np.where(np.isfinite(best), best, 0), -20.0), 0.0).astype(np.float32)


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word by the Viterbi algorithm, for many texts at once.

    ``scores`` holds the words of all texts one after another and ``sizes`` how
    many each text has. Each change of language within a text costs ``penalty``.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    came = np.zeros(scores.shape, dtype=np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(sizes), scores.shape[1]), dtype=np.float64)
    for step, n in enumerate(active):
        at, held = starts[:n] + step, total[:n]
        if step:
            best = held.argmax(axis=1)
            moved = held[np.arange(n), best][:, None] - penalty
            came[at] = np.where(moved > held, best[:, None], stay)
            held = np.maximum(held, moved)
        total[:n] = held + scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    label = total.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each text, and its spans of one language.

    Returns doc_id, lang_pred, score and spans, an array of (lang, words) in text
    order. ``lang_pred`` is the language with the most words; ``score``, from 0 to
    1, is its share of the words times how clearly they, span by span, speak for
    it. Words are those with a letter. A text that is NULL or has no letter is ``und`` with
    score 0 and no spans. One row per input row; reads doc_id and text only.
    """
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for block in blocks(batch.column(1).to_pylist()) for row in _label_block(block, model)]
            langs, scores, _, spans = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, span_type)], ["doc_id", "lang_pred", "score", "spans"])

    span_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        labelled, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: long>>")


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_clarity: float = 0.3) -> DataFrame:
    """The documents with a recognisable language, with all their columns.

    One span whose own words speak for its language with at least
    ``least_clarity`` is enough, however many languages a text mixes. NULL texts
    and texts without letters go. A model without languages tells nothing about
    any document, so all stay.
    """
    if not model.languages:
        return docs
    text = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row for block in blocks(batch.column(text).to_pylist()) for row in _label_block(block, model))
            yield batch.filter(pa.array([lang != "und" and clearest >= least_clarity for lang, _, clearest, _ in rows],
                                        pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def _label_block(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float, float, list[dict]]]:
    """Each text's main language, its score, how clear the clearest span is, and the spans."""
    words, at, sizes = _words(texts)
    if not len(at) or not model.languages:
        yield from (("und", 0.0, 0.0, []) for _ in texts)
        return
    scores = word_scores(words, model)[at]
    labels = best_labels(scores, sizes, SWITCH_PENALTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    text, label, length = owner[starts], labels[starts].astype(np.int64), np.diff(starts, append=len(at))
    totals = np.add.reduceat(scores, starts, axis=0, dtype=np.float64)
    label[~totals.any(axis=1)] = model.usual  # no word is in a script that the model tells apart
    clear = 1 / np.exp(np.minimum(totals - np.take_along_axis(totals, label[:, None], axis=1), 50)).sum(axis=1)

    counts, told, evidence = np.zeros((3, len(sizes), len(model.languages)))
    np.add.at(counts, (text, label), length)
    np.add.at(told, (text, label), length * clear)
    np.add.at(evidence, text, totals)
    clearest = np.zeros(len(sizes))
    np.maximum.at(clearest, text, clear)
    main = np.lexsort((evidence, counts), axis=-1)[:, -1]
    spans = [[] for _ in texts]
    for i, lang, n in zip(text.tolist(), label.tolist(), length.tolist()):
        spans[i].append({"lang": model.languages[lang], "words": n})
    for i, size in enumerate(sizes.tolist()):
        if size:
            yield model.languages[main[i]], float(told[i, main[i]] / size), float(clearest[i]), spans[i]
        else:
            yield "und", 0.0, 0.0, []


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of the ids, and NULL ones."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that two thirds of them teach."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~is_held_out()))
    return label_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans")
