"""Rules that tell junk by its form, checked cheapest and most telling first.

On a sample of the documents, each rule's cost and the share that it rejects
are measured.  The rules then stand in one CASE expression in the order of
rejections per second, so a document that breaks an early rule never pays for
the later ones.  The order changes only the time, never which documents pass.

All of it is DataFrame functions; nothing leaves the JVM and nothing is
shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words that a repeated run has.
RUN = 8
#: Documents on which the rules are timed, about.
SAMPLE_ROWS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is worked out once, however often body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return let(F.btrim(text, F.lit(SPACE)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def lines_of(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def copies(items: Column) -> Column:
    """How many items equal an earlier one."""
    return let(items, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words that stand in a run of RUN words found at least twice."""
    # Word by word, since slice() would copy the whole array for each run.  The words are bound here, or a filter on the
    # result could put their definition in for each use.
    runs = let(words, lambda w: F.when(F.size(w) > RUN, F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(RUN))))))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(ordered, lambda s: F.filter(s, lambda e, i: e.h.eqNullSafe(F.get(s, i + 1).h) | ((i > 0) & e.h.eqNullSafe(F.get(s, i - 1).h))))
        starts = F.sort_array(F.transform(found, lambda e: e.i))
        # Each run adds the words up to where the next one begins.
        own = let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(RUN), F.coalesce(F.get(p, i + 1) - x, F.lit(RUN)))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    # Most texts repeat nothing, and only the others are sorted.
    return F.coalesce(let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))), F.lit(0))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at."""
    return {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines_of(text)),
        "n_dup_lines": copies(lines_of(text)),
        "n_repeat_words": repeated_words(words),
        "n_wordless": F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))),
        "n_cut_lines": F.size(F.filter(lines_of(text), lambda line: line.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))),
    }


def rules(m: dict[str, Column]) -> dict[str, Column]:
    """By name, when a document breaks each rule."""
    return {
        "few words": m["n_words"] < 20,
        "repeated runs": 100 * m["n_repeat_words"].cast("long") > 30 * m["n_words"],
        "odd word length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"].cast("long") > 15 * m["n_words"]),
        "symbols": 5 * m["n_symbols"].cast("long") > m["n_words"],
        "repeated lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "words without letters": 2 * m["n_wordless"] > m["n_words"],
        "cut lines": 2 * m["n_cut_lines"] > m["n_lines"],
    }


def first_broken(order: list[str], conditions: dict[str, Column]) -> Column:
    """The first rule in this order that a document breaks, or null; rules after it aren't worked out."""
    found = F.when(conditions[order[0]], order[0])
    for name in order[1:]:
        found = found.when(conditions[name], name)
    return found


def with_words(documents: DataFrame, *others: str) -> DataFrame:
    text = documents.select(*others, F.coalesce("text", F.lit("")).alias("text"))
    return text.withColumn("words", words_of(F.col("text")))


def order_of_rules(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by how many documents each rejects in a second, on a sample of about sample_rows documents."""
    share = min(1.0, sample_rows / max(documents.count(), 1))
    sample = documents.select("text").sample(share, seed=1).repartition(4)
    sample = with_words(materialize(sample, run_dir(documents.sparkSession, "rule-sample")))
    worth = {}
    for name, broken in {"": F.size("words") < 0, **rules(measures(F.col("text"), F.col("words")))}.items():
        times = []
        for _ in range(2):  # the first run also pays for compiling
            begin = time.monotonic()
            rejected = sample.agg(F.count_if(broken)).first()[0]
            times.append(time.monotonic() - begin)
        worth[name] = (rejected, min(times))
    splitting = worth.pop("")[1]  # every rule needs the words
    return sorted(worth, key=lambda name: -worth[name][0] / max(worth[name][1] - splitting, 0.001))


def passing_documents(documents: DataFrame) -> DataFrame:
    """The rows of documents that break no rule, with all their columns.

    documents needs text.  Null, empty and blank texts have no words and go.
    """
    text, order = F.coalesce("text", F.lit("")), order_of_rules(documents)
    # Bound inside the condition: as a column, the words would be put in for each of their uses when the filter moves down.
    return documents.where(let(words_of(text), lambda words: first_broken(order, rules(measures(text, words)))).isNull())


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per row of documents: doc_id, the main measures, and whether it breaks no rule (kept).

    documents needs doc_id and text; other columns are ignored, and rows may
    repeat.  A null text counts as empty.  base_failed: the text has fewer
    than 20 words, or over 30 % of them stand in repeated runs.
    """
    told = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    all_measures = measures(F.col("text"), F.col("words"))
    rows = with_words(documents, "doc_id").withColumns({name: all_measures[name].cast("long") for name in told})
    conditions = rules(all_measures | {name: F.col(name) for name in told})  # those told anyway cost nothing more
    broken = first_broken(order_of_rules(documents), conditions)
    return rows.select("doc_id", *told, (conditions["few words"] | conditions["repeated runs"]).alias("base_failed"),
                       broken.isNull().alias("kept"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of all documents and whether each passes the rules."""
    return judge_documents(read_table(spark, data_dir, "documents"))
