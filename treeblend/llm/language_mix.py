"""Languages of documents as mixtures, found by expectation-maximisation.

Each language has a distribution over character trigrams, counted on labelled
documents. A document is a mixture of languages: its proportions are those under
which its trigrams are most likely. A language stays in the answer only if it
raises the likelihood by more than a penalty that grows with the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.sources.tables import read_table

BUCKETS = 1 << 16
FIRST_ROUNDS, ROUNDS = 4, 16
PENALTY = 6.0
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"
LEAST_SHARE = 0.5


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language with a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = language_mixtures(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def with_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no main language; a missing lang is filled in.

    The main language must make up LEAST_SHARE of a document. Documents without
    letters have none, and so has every document if no row of ``labelled`` has a lang.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled))
    return docs.mapInArrow(lambda b: with_main_language(b, shared.value), docs.schema)


def with_main_language(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")], ["doc_id", "text"])
        for found in mixtures(iter([texts]), model):
            known = pc.and_(pc.not_equal(found["lang_pred"], UNKNOWN), pc.greater_equal(found["score"], LEAST_SHARE))
            columns = [pc.coalesce(c, found["lang_pred"]) if name == "lang" else c for name, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(known)


class LanguageModel:
    """Log-free trigram probabilities, one column for each language."""

    def __init__(self, languages: list[str], probabilities: np.ndarray):
        self.languages, self.probabilities = languages, probabilities


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Trigram distributions from every row of ``labelled`` (text, lang) with a lang.

    Counts are summed on the executors; what reaches the driver has at most
    65,536 rows for each language.
    """
    counts = labelled.where("lang is not null").select("lang", "text").mapInArrow(trigram_counts, "lang string, bucket int, n long")
    total = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[total["bucket"], np.searchsorted(languages, total["lang"])] += total["n"]
    return LanguageModel(languages, (table / table.sum(axis=0)).astype(np.float32))


def language_mixtures(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages, shares) for each row of ``docs``.

    lang_pred has the largest share and score is that share; languages and shares
    hold the whole selected set, largest first. A null text, one without letters,
    and every text when the model knows no language, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: mixtures(b, shared.value), "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>"
    )


def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: the first text's index, the trigram buckets of all, and where each text's begin and the last one's end.

    Trigrams are taken over lower-case letters; a run of anything else counts as
    one border. Those without a letter in the middle are left out.
    """
    global LETTERS
    if LETTERS is None:
        LETTERS = letter_table()
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop] or "") <= BLOCK_CHARS):
            size += len(texts[stop] or "")
            stop += 1
        group = [(t or "").lower() + "\n" for t in texts[at:stop]]
        codes = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.concatenate([[0], np.cumsum([len(g) for g in group])])
        letter = LETTERS[codes]
        codes = np.where(letter, codes, 0)
        before, after = np.concatenate([[0], codes[:-1]]).astype(np.uint32), np.concatenate([codes[1:], [0]]).astype(np.uint32)
        mixed = (before * np.uint32(0x9E3779B1) ^ codes * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        counts = np.concatenate([[0], np.cumsum(letter)])
        yield at, (mixed >> np.uint32(16))[letter].astype(np.int32), counts[ends]
        at = stop


LETTERS: np.ndarray | None = None


def trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        order = sorted(range(len(languages)), key=languages.__getitem__)
        texts = batch.column(1).to_pylist()
        for first, buckets, ends in trigrams([texts[k] for k in order]):
            names = [languages[k] for k in order[first : first + len(ends) - 1]]
            for name in sorted(set(names)):
                low, high = names.index(name), len(names) - names[::-1].index(name)
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(buckets[ends[low] : ends[high]], minlength=BUCKETS)
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["lang", "bucket", "n"]
        )


def mixtures(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "lang_pred", "score", "languages", "shares"]
    for batch in batches:
        best, scores, sets, shares = [], [], [], []
        for _, buckets, ends in trigrams(batch.column(1).to_pylist()):
            for share in selected_shares(model.probabilities, buckets, ends):
                order = [k for k in np.argsort(-share, kind="stable").tolist() if share[k] > 0]
                best.append(model.languages[order[0]] if order else UNKNOWN)
                scores.append(min(1.0, float(share[order[0]])) if order else 0.0)
                sets.append([model.languages[k] for k in order])
                shares.append([float(share[k]) for k in order])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))],
            names,
        )


def selected_shares(probabilities: np.ndarray, buckets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each text's language shares, zero for languages outside its selected set."""
    languages = probabilities.shape[1]
    result = np.zeros((len(ends) - 1, languages))
    full = np.flatnonzero(np.diff(ends))
    if not len(full) or not languages:
        return result
    likely, starts, sizes = probabilities[buckets], ends[full], np.diff(ends)[full]
    single = np.add.reduceat(np.log(likely), starts, axis=0, dtype=np.float64)
    # A few rounds show which texts may be mixtures; only those are fitted to the end.
    share, fit = maximised(likely, starts, sizes, np.full((len(full), languages), 1 / languages, np.float32), FIRST_ROUNDS)
    penalty = PENALTY * np.log(sizes + 1.0)
    result[full, single.argmax(axis=1)] = 1
    for k in np.flatnonzero(fit - single.max(axis=1) > penalty / 2).tolist():
        part, order = likely[starts[k] : starts[k] + sizes[k]], np.argsort(-share[k])
        chosen, value = result[full[k]], single[k].max()
        for count in range(2, languages + 1):
            start = np.zeros((1, languages), np.float32)
            start[0, order[:count]] = 1 / count
            shares, fits = maximised(part, np.zeros(1, np.int64), sizes[k : k + 1], start, ROUNDS)
            if fits[0] - value <= penalty[k]:
                break
            chosen, value = shares[0], fits[0]
        result[full[k]] = chosen
    return result


def maximised(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the shares, and the log-likelihood they reach."""
    for _ in range(rounds):
        weighted = likely * np.repeat(share, sizes, axis=0)
        weighted /= weighted.sum(axis=1, keepdims=True)
        share = (np.add.reduceat(weighted, starts, axis=0) / sizes[:, None]).astype(np.float32)
    total = (likely * np.repeat(share, sizes, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), starts, dtype=np.float64)
