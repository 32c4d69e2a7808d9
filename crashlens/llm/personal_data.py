"""Personal data and secrets replaced by surrogates, in DataFrame functions alone.

A surrogate is made from a keyed hash of what is replaced, so the same person
or number reads the same everywhere, however it is written.  It keeps the
type and the format: a phone number its country code and punctuation, a name
its form of address, gender, script and number of words.  Surrogates that
meet each other or real data are drawn anew until all are distinct.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sinks.storage import materialize, run_dir
from crashlens.sources.tables import read_table

#: Forms of address by script and gender.
ADDRESS = {
    ("latin", "f"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"],
    ("latin", "m"): ["Mr", "Herr", "Monsieur", "Señor"],
    ("cyrillic", "f"): ["г-жа", "Госпожа"],
    ("cyrillic", "m"): ["г-н", "Господин"],
}
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): ["Ada", "Bella", "Clara", "Dora", "Elena", "Greta", "Helen", "Irene"],
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Жанна", "Ирина", "Лидия", "Нина"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Кирилл", "Лев"],
}
#: Syllables of surnames, one for each hexadecimal digit, and their feminine and masculine endings.
SYLLABLES = {
    "latin": ["ba", "co", "da", "fe", "ga", "ho", "ka", "le", "ma", "no", "pa", "ro", "sa", "ti", "va", "we"],
    "cyrillic": ["ба", "во", "га", "де", "жа", "зи", "ка", "ле", "ма", "но", "па", "ро", "са", "ти", "фа", "ше"],
}
ENDINGS = {("latin", "f"): "n", ("latin", "m"): "n", ("cyrillic", "f"): "ва", ("cyrillic", "m"): "в"}

_NAME = "(?:" + "|".join(x for v in ADDRESS.values() for x in v) + r")\.? \p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++)?"
_IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: What every text with personal data has; much faster to look for.
HINT = r"[0-9@]|[MFHSгГ][\p{L}-]{1,8}+\.? \p{Lu}"
#: Matches begin where a word or number does, so no text is searched twice.
PATTERN = r"(?<![\wÀ-ɏ])(?:" + "|".join([
    r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])",
    _IP,
    r"(?<![\w-])\d{13,19}(?!\w)|(?<![\w-])\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}(?!\w)",
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    r"(?<![\w(.-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    r"(?<!\p{L})" + _NAME,
]) + ")"


def kind_of(value: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike("^[0-9a-f]{32,64}$"), "secret")
            .when(value.rlike(f"^{_IP}$"), "ip").when(value.rlike(r"^\p{L}"), "name").otherwise("number"))


def identity_of(value: Column, kind: Column) -> Column:
    """Equal for two ways of writing the same."""
    return (F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
            .when(kind == "name", F.lower(F.regexp_replace(value, r"^\S+ ", ""))).otherwise(F.lower(value)))


def _filled(value: Column, kept: Column, hex_digits: Column) -> Column:
    """value with its digits, but for the first kept ones, replaced in order."""
    digits = F.translate(hex_digits, "abcdef", "036925")
    def sign(char: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike("[0-9]") & (nth > kept), F.substring(digits, (nth - 1) % 64 + 1, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), sign), "")


def _name(value: Column, hex_digits: Column, attempt: int) -> Column:
    """Form of address, and a given name and surname as far as value has them."""
    out = F.lit(None).cast("string")
    digit = lambda i: F.conv(F.substring(hex_digits, i, 1), 16, 10).cast("int")
    for (script, gender), forms in ADDRESS.items():
        pick = lambda words, i: F.element_at(F.array(*map(F.lit, words)), digit(i) % len(words) + 1)
        surname = F.concat(F.initcap(F.concat(*(pick(SYLLABLES[script], i) for i in range(1, 4 + attempt)))), F.lit(ENDINGS[script, gender]))
        whole = F.concat(F.regexp_extract(value, r"^\S+ ", 0),
                         F.when(value.rlike(r"^\S+ \S+ \S+"), F.concat(pick(GIVEN[script, gender], 40), F.lit(" "))).otherwise(""), surname)
        out = F.when(value.rlike("^(?:" + "|".join(forms) + r")\.? "), whole).otherwise(out)
    return out


def surrogate(value: Column, kind: Column, identity: Column, key: str, attempt: int) -> Column:
    """What stands for value at the given attempt; equal identities get equal digits and letters."""
    h = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, identity, F.lit(str(attempt))), 256)
    letters = F.translate(F.substring(h, 1, 8 + attempt), "0123456789", "ghijklmnop")
    octets = F.concat_ws(".", *(F.conv(F.substring(h, 1 + 2 * i, 2), 16, 10) for i in range(4)))
    country = F.length(F.regexp_extract(value, r"^\+(\d{1,3})\D", 1))
    return (F.when(kind == "email", F.concat(letters, F.lit("."), F.translate(F.substring(h, 40, 2), "abcdef", "036925"), F.lit("@example.com")))
            .when(kind == "secret", F.substring(h, F.lit(1), F.length(value)))
            .when(kind == "ip", octets).when(kind == "name", _name(value, h, attempt))
            .otherwise(_filled(value, country, h)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct value: value, surrogate.

    Two identities never share one, and none is a real value's identity.
    Every round settles those without such a clash; the rest draws again.
    """
    folder = run_dir(values.sparkSession, "surrogates")
    kind = kind_of(F.col("value"))
    real = materialize(values.distinct().select("value", kind.alias("kind"), identity_of(F.col("value"), kind).alias("identity")), f"{folder}/values")
    taken = real.select("kind", F.col("identity").alias("drawn")).distinct()
    left, done, attempt = real, None, 0
    while True:
        drawn = left.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("identity"), key, attempt))
        drawn = materialize(drawn.withColumn("drawn", identity_of(F.col("surrogate"), F.col("kind"))), f"{folder}/drawn-{attempt}")
        # An identity may be written in several ways; it is settled in all of them or none.
        rivals = drawn.groupBy("kind", "drawn").agg(F.min("identity").alias("winner"))
        free = rivals.join(taken, ["kind", "drawn"], "left_anti")
        lost = drawn.join(free, ["kind", "drawn"], "left").groupBy("kind", "identity").agg(
            F.bool_or(F.coalesce(F.col("winner") != F.col("identity"), F.lit(True))).alias("lost"))
        judged = materialize(drawn.join(lost, ["kind", "identity"]), f"{folder}/judged-{attempt}")
        settled = judged.where("not lost")
        done = settled if done is None else done.union(settled)
        taken = taken.union(settled.select("kind", "drawn").distinct())
        left = judged.where("lost").select("value", "kind", "identity")
        if left.isEmpty():
            return done.select("value", "surrogate")
        attempt += 1


def replace_personal_data(documents: DataFrame, key: str | None = None, count: str = "n_replaced") -> DataFrame:
    """documents with surrogates in text, and a column, named by count, with the number of replacements.

    documents needs a text column; its other columns are kept as they are, but
    for one that has count's name already, which is replaced.
    Texts without personal data, empty and null ones stay as they are and
    count 0.  key is the secret that surrogates depend on: whoever knows it can
    tell which values they stand for.  Without one, a new one is drawn and
    forgotten, so that a second run gives other surrogates.
    """
    key = key or secrets.token_hex(32)
    documents = documents.drop(count)
    folder = run_dir(documents.sparkSession, "personal-data")
    found = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(PATTERN), F.lit(False))
    names = documents.columns
    row = F.struct(*(F.col(f"`{c}`") for c in names))
    pattern = F.lit(PATTERN)
    # Only texts with personal data are moved; each keeps its pieces and what stands between them.
    private = materialize(documents.where(found).select(
        row.alias("row"), F.split("text", PATTERN, -1).alias("between"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"),
        F.monotonically_increasing_id().alias("number")), f"{folder}/private")
    each = private.select("number", F.posexplode("values").alias("place", "value"))
    drawn = surrogates(each.select("value"), key)
    new = (each.join(drawn, "value").groupBy("number")
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda x: x["surrogate"]).alias("new")))
    pieces = F.zip_with("between", "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = private.join(new, "number").select(
        *(F.array_join(pieces, "").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in names),
        F.size("new").alias(count))
    return documents.where(~found).withColumn(count, F.lit(0)).union(replaced)


def private_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key).select("doc_id", "text", "n_replaced")
