"""Which documents are fit for training: a text classifier, corrected by what is known of each site.

The classifier gives every document log-odds from its words and make-up.  A
site's posterior is its documents' mean probability, shrunk towards the
level above: a path of few documents counts almost as its host does, and a
host of few documents as the whole corpus.  A document's own evidence is then
moved by how much its path's posterior differs from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import ALPHANUMERIC, distinct, mix, runs, split_words, text_bytes
from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 10_000
WORD_BITS = 18
#: Words also count by how they begin, so that a word is known by its stem (in bytes).
STEMS = (4, 5, 6)
MADE_UP_OF = 11  # measures of a text's make-up, before its words

_UPPER, _DIGIT, _LETTER, _OTHER = (np.zeros(256, dtype=bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = True
_LETTER[ALPHANUMERIC] = True
_OTHER[33:127] = True
_OTHER &= ~ALPHANUMERIC
_COMMON_MARKS = np.zeros(256, dtype=bool)
_COMMON_MARKS[[ord(c) for c in ".,;:'\"()-?"]] = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's make-up, and the numbers of its different words and their stems."""
    raw, at = text_bytes(texts)
    count = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[raw])])[at])
    words = split_words(texts, ALPHANUMERIC)
    stems = [split_words(texts, ALPHANUMERIC, most) for most in STEMS]
    size, n_words, lines = np.maximum(np.diff(at), 1), np.maximum(np.diff(words.first), 1), np.zeros(256, dtype=bool)
    lines[10] = True
    numbers = lambda x: distinct((x >> np.uint64(64 - WORD_BITS)).astype(np.int32))
    own = [numbers(np.concatenate([words.of(r), *(mix(s.of(r) + np.uint64(m)) for s, m in zip(stems, STEMS))]))
           for r in range(len(words))]
    different = np.array([len(distinct(words.of(r))) for r in range(len(words))])
    # Marks that prose hardly has, and words said twice in a row: a few are enough to tell.
    odd = count(_OTHER & ~_COMMON_MARKS)
    twice = np.concatenate([[0], np.cumsum(words.hashes[1:] == words.hashes[:-1])]) if len(words.hashes) else np.zeros(1, int)
    last = np.maximum(words.first[1:] - 1, 0)
    again = np.where(np.diff(words.first) > 1, twice[last] - twice[np.minimum(words.first[:-1], last)], 0)
    made = np.stack([
        np.ones(len(own)), count(_UPPER) / size * 5, count(_DIGIT) / size * 5, odd / size * 5,
        count(_COMMON_MARKS) / size * 5, np.log(n_words) / 5, different / n_words,
        count(lines) / n_words * 5, np.log1p(odd) / 3, np.log1p(again) / 3, np.log1p(again / n_words * 100) / 3], axis=1)
    return np.clip(made, 0, 3), own


def fit(made: np.ndarray, words: list[np.ndarray], good: np.ndarray, rounds: int = 300, penalty: float = 2e-3) -> np.ndarray:
    """Weights of a logistic regression; only words clearly tied to one class get one."""
    n, width = len(good), 1 << WORD_BITS
    row, word = np.repeat(np.arange(n), [len(w) for w in words]), np.concatenate([*words, np.zeros(0, np.int32)])
    having, having_good = np.bincount(word, minlength=width), np.bincount(word, weights=good[row], minlength=width)
    rate = good.mean() if n else 0.5
    z = (having_good - having * rate) / np.sqrt(having * rate * (1 - rate) + 1)
    chosen = np.flatnonzero(np.abs(z) > 4)
    keep = np.isin(word, chosen)
    row, word = row[keep], np.searchsorted(chosen, word[keep])
    weights, speed = np.zeros(MADE_UP_OF + len(chosen)), np.full(MADE_UP_OF + len(chosen), 1e-8)
    for _ in range(rounds if n else 0):
        odds = made @ weights[:MADE_UP_OF] + np.bincount(row, weights=weights[MADE_UP_OF:][word], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good
        slope = np.concatenate([made.T @ error, np.bincount(word, weights=error[row], minlength=len(chosen))]) / n
        slope += penalty * weights * (np.arange(len(weights)) > 0) / 10
        speed += slope * slope
        weights -= 0.5 * slope / np.sqrt(speed)
    out = np.zeros(MADE_UP_OF + width)
    out[:MADE_UP_OF] = weights[:MADE_UP_OF]
    out[MADE_UP_OF + chosen] = weights[MADE_UP_OF:]
    return out


def fit_on_labels(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Fit on labelled documents, a random max_labelled of them if there are more.

    A document is good if its quality is 1 and it isn't toxic; labels without
    either value are left out.
    """
    good = (labels.select(F.col("doc_id").cast("long").alias("_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
            .where("good is not null and _id is not null").groupBy("_id").agg(F.min("good").alias("good"))
            .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            made, words = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(list(made), pa.list_(pa.float64())),
                                              pa.array(words, pa.list_(pa.int32()))], ["good", "made", "words"])

    found = (documents.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_id")).select("good", "text")
             .mapInArrow(rows, "good boolean, made array<double>, words array<int>").toArrow())
    made, words = found["made"].combine_chunks(), found["words"].combine_chunks()
    return fit(made.flatten().to_numpy().reshape(-1, MADE_UP_OF),
               np.split(words.flatten().to_numpy(), np.cumsum(words.value_lengths().to_numpy())[:-1]) if len(words) else [],
               found["good"].to_numpy().astype(float))


def with_evidence(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """documents and their log-odds by the classifier, as a column `evidence`."""
    weights = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            made, words = text_features(batch["text"])
            odds = made @ weights.value[:MADE_UP_OF] + np.array([weights.value[MADE_UP_OF:][w].sum() for w in words])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds, pa.float64())], [*batch.schema.names, "evidence"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return documents.mapInArrow(score, f"{kinds}, evidence double")


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def path_posteriors(evidence: DataFrame, strength: float) -> DataFrame:
    """host, path and shift: how far the path's posterior log-odds lie from the corpus's.

    strength is the number of documents that the level above counts for.
    """
    # Written once, so that the documents aren't judged anew for each level.
    paths = materialize(evidence.groupBy("host", "path").agg(
        F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("good"), F.count(F.lit(1)).alias("n")), run_dir(evidence.sparkSession, "paths"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    whole = hosts.agg((F.sum("host_good") + 0.5) / (F.sum("host_n") + 1)).first()[0]
    whole = 0.5 if whole is None else whole
    host = (F.col("host_good") + strength * whole) / (F.col("host_n") + strength)
    path = (F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)
    hosts = hosts.select(F.col("host").alias("_host"), host.alias("host_rate"))
    return paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select(
        "host", "path", (logit(path) - logit(F.lit(whole))).alias("shift"))


def judge_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", strength: float = 50.0,
                  site_weight: float = 0.5) -> DataFrame:
    """documents with their evidence, their site's shift, and the probability of being good.

    documents needs doc_id, text and the columns named by host and path; all
    its columns are kept.  labels needs doc_id, quality and toxic.  Null and
    empty texts have no words, and null hosts and paths are sites of their own.
    Columns of documents named like the three new ones are replaced.
    """
    documents = documents.drop("evidence", "site_shift", "probability")
    spark = documents.sparkSession
    weights = fit_on_labels(documents, labels)
    own = with_evidence(documents.select(F.col(host).alias("host"), F.col(path).alias("path"), "text"), weights).drop("text")
    # Written first, so that Spark sees its size and needn't shuffle the documents if it is small.
    sites = materialize(path_posteriors(own, strength), run_dir(spark, "site-posteriors")).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("shift").alias("site_shift"))
    judged = with_evidence(documents, weights)
    return (judged.join(sites, judged[host].eqNullSafe(sites["_host"]) & judged[path].eqNullSafe(sites["_path"]), "left")
            .drop("_host", "_path")
            .withColumn("probability", 1 / (1 + F.exp(-(F.col("evidence") + site_weight * F.col("site_shift"))))))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of documents that are more likely good than threshold, with their columns."""
    aside = {name: f"_own_{name}" for name in ("evidence", "site_shift", "probability") if name in documents.columns}
    good = judge_quality(documents.withColumnsRenamed(aside), labels).where(F.col("probability") >= threshold)
    return good.select(*(F.col(aside.get(name, name)).alias(name) for name in documents.columns))


def accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents fit for training, with the evidence for each."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.where("probability >= 0.5").select("doc_id", "source", "lang", "evidence", "site_shift", "probability")
