"""License scan, decontamination, quality and personal data on small texts made up here."""

import random
import re

import numpy as np
import pyarrow as pa

from crashlens.llm.decontamination import ItemIndex, contaminated, edit_distance
from crashlens.llm.license_scan import scan_licenses
from crashlens.llm.personal_data import replace_personal_data
from crashlens.llm.quality import good_documents, judge_quality

SCHEMA = "doc_id long, text string, label string, evidence string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["stone", "river", "lamp", "green", "walk", "often", "seven", "cloud"]) + rng.choice(["", "s", "y"]) for _ in range(n))


def test_licenses(spark):
    texts = [
        (1, "See the Apache  License, or the MIT-License. apache license"), (2, None), (3, "apacheé license mit licenses"),
        (4, "x " * 50 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this thing "
            "and its associated documentation files"), (5, "")]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, texts)).collect()}
    assert tuple(got[1])[1:7] == (10, 3, 2, 8, "apache,mit", "apache,mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].base_labels) == (0, 0, None, "")
    assert (got[3].n_base, got[3].labels) == (0, "")
    assert (got[4].base_labels, got[4].labels) == ("", "mit") and 0.8 <= got[4].score < 1
    assert scan_licenses(frame(spark, [])).count() == 0


def test_places_of_license_notices(spark):
    notice = "released under the mit license"
    text = f"{notice} {notice} " + "x " * 20 + "released under the old mit license"
    row = scan_licenses(frame(spark, [(1, text)]), notices={notice: "mit"}).first()
    assert [tuple(x)[1:] for x in row.notices] == [("mit", 0, 4, 1.0), ("mit", 5, 9, 1.0), ("mit", 30, 35, 1.0)]


def test_contaminated_documents(spark):
    rng = random.Random(3)
    items = [prose(rng, 40) for _ in range(6)]
    edited = items[2].replace("river", "rivet", 1).replace("lamp", "lump", 1)
    texts = [(0, prose(rng, 50) + items[0].upper().replace(" ", ",\n") + prose(rng, 9)), (1, items[1]), (2, "a " + edited + " b"),
             (3, items[3][:len(items[3]) // 2] + prose(rng, 40)), (4, None), (5, ""), (6, items[0] + " " + items[5])]
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "of"), (0, items[0])], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contaminated(frame(spark, texts), benchmark).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (6, 0), (6, 5)]
    assert contaminated(frame(spark, texts), benchmark.where("item_id > 99")).count() == 0


def test_quality_on_held_out_labels(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(900):
        text, bad, toxic = prose(rng, rng.randrange(20, 200)), i % 5 == 0, i % 5 == 1
        if bad:
            text = re.sub(" ", "*** ", text)
        if toxic:
            text += " grumbleword " + prose(rng, 20)
        rows.append((i, text, "hot" if i % 3 else None, "en"))
        if i < 600:
            labels.append((i, int(not bad), int(toxic)))
    documents = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "new", "xx")], "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame([*labels, (3, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(documents, known).collect()}
    held = range(600, 900)
    assert sum((i in kept) == (i % 5 > 1) for i in held) >= 0.97 * len(held)
    assert judge_quality(documents, known).count() == 902
    assert good_documents(documents.limit(0), known).columns == documents.columns


def test_personal_data(spark):
    # All names, numbers and secrets here are made up for the test.
    token = "0123456789abcdef0123456789abcdef01234567"
    texts = [
        (1, f"Mail Ann.Lee@example.net or ann.lee@example.net, +1 (930) 555-2361, +1-930-555-2361. token = \"{token}\""),
        (2, "Mrs Ann Lee met Mr. Lee and г-жа Иванова at 10.1.2.3, card 4111 1111 1111 1111."), (3, None), (4, ""), (5, "Plain text, 2024."),
        (6, "10.1.2.3"), (6, "10.1.2.3")]
    got = {r.doc_id: r for r in replace_personal_data(frame(spark, texts), "key").collect()}
    assert [got[i].n_replaced for i in range(1, 7)] == [5, 5, 0, 0, 0, 1]
    assert (got[3].text, got[4].text, got[5].text, got[1].label) == (None, "", "Plain text, 2024.", "x")
    one = re.fullmatch(r'Mail (\S+@\S+) or (\S+@\S+), \+1 \((\d{3})\) (\d{3})-(\d{4}), \+1-(\d{3})-(\d{3})-(\d{4})\. token = "([0-9a-f]{40})"', got[1].text)
    assert one and one[1] == one[2] and one.group(3, 4, 5) == one.group(6, 7, 8) and one[9] != token
    two = re.fullmatch(r"Mrs (\w+ \w+) met Mr\. (\w+) and г-жа ([А-Я][а-я]+ва) at ([\d.]+), card (\d{4} \d{4} \d{4} \d{4})\.", got[2].text)
    assert two and "Lee" not in got[2].text and got[6].text == two[4] != "10.1.2.3"


def test_surrogates_stay_distinct(spark):
    # Made-up names of one form: far more than there are short surnames.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"Mr X{a}{b}{c}" for a in letters for b in letters for c in letters[:9]]
    got = replace_personal_data(frame(spark, list(enumerate(names))), "key").collect()
    assert len({r.text for r in got}) == len(names)


def full_table_distance(item, text):
    last = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        now = [i]
        for j, d in enumerate(text, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (c != d)))
        last = now
    return min(last)


def test_banded_alignment_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        item = [rng.choice(b"ab12") for _ in range(rng.randrange(5, 40))]
        text = [x for x in item for x in ([] if rng.random() < 0.07 else [x, 120] if rng.random() < 0.07 else [x])]
        before = rng.randrange(4)
        text = [rng.choice(b"ab12") for _ in range(before)] + text[rng.randrange(3):]
        got = edit_distance(np.array(item, np.uint8), np.array(text, np.uint8), -len(item), len(text) + len(item) + 1, 99)
        assert got == full_table_distance(item, text)


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "What is 2+2?"), (2, "Rome"), (3, "?!"), (4, None), (5, "Été")], "item_id long, text string")
    texts = [(1, "So: what is 2 + 2? Five."), (2, "What is 22"), (3, "Romeo and chrome"), (4, "in rome"), (5, "ROME"), (6, None), (7, "l'été."), (8, "")]
    got = sorted((r.doc_id, r.item_id) for r in contaminated(frame(spark, texts), benchmark).collect())
    assert got == [(1, 1), (2, 1), (4, 2), (5, 2), (7, 5)]


def test_items_that_begin_alike_meet_no_text_that_only_begins_so():
    opening = "Read the following passage with care and then choose the best answer. "
    rng = random.Random(4)
    items = [opening + "".join(rng.choice("abcdefgh ") for _ in range(150)) for _ in range(3000)]
    index = ItemIndex(list(range(3000)), items, 0.05)
    assert list(index.find(pa.array([opening * 150, items[7], "x" + items[9][:100] + "y" + items[9][101:]]))) == [(1, 7, 0), (2, 9, 1)]
