import re

from corpus import DOC_SCHEMA, frame, rows_of
from pyspark.sql import functions as F

from pitlane.llm.surrogates import replace_personal_data

# all people, addresses and numbers here are made up
TEXTS = [
    "Write to Ann.Lee7@mail.example.com or +1 (743) 555-3824, card 4785 3805 9239 1139.",
    "ann.lee7@mail.example.com; 4785380592391139; +1 743 555 3824; from 70.23.22.57.",
    "Mrs. Petrova met Mr. Smith. Frau Petrova left. Госпожа Иванова",
    "version 1.2.3, 12345 and a@b are clean", None, "", "x " * 50000 + "bo@mail.example.com",
]


def test_surrogates_keep_type_and_tell_people_apart(spark):
    rows = rows_of(TEXTS) + [(0, TEXTS[0], "en", "s0", 1), (None, "bo@mail.example.com", None, None, None)]
    docs = frame(spark, rows).withColumns({"found": F.lit(1), "kind": F.lit("x"), "who": F.lit(2), "n_replaced": F.lit("x")})
    got = replace_personal_data(docs, "key").collect()
    assert len(got) == len(rows)
    text = {r.doc_id: r.text for r in got}
    first = re.fullmatch(r"Write to ([A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com) or \+1 \((\d{3})\) (\d{3})-(\d{4}), card (4\d{3} \d{4} \d{4} \d{4})\.", text[0])
    mail, *phone, card = first.groups()
    assert text[1].startswith(f"{mail.lower()}; {card.replace(' ', '')}; +1 {' '.join(phone)}; from ")
    assert "70.23.22.57" not in text[1] and re.search(r"from (\d+\.){3}\d+\.$", text[1])
    woman, man = re.fullmatch(r"Mrs\. ([A-Z][a-z]{5}a) met Mr\. ([A-Z][a-z]{4})\. Frau \1 left\. Госпожа [А-Я][а-я]{5}а", text[2]).groups()
    assert woman != "Petrova" and man != "Smith" and "Иванова" not in text[2]
    assert [text[i] for i in (3, 4, 5)] == TEXTS[3:6]
    assert text[6] == "x " * 50000 + text[None] and text[None] != "bo@mail.example.com"


def test_short_formats_stay_distinct(spark):
    texts = [f"{a}@x.example" for a in "abcdefghijk"]
    got = [r.text for r in replace_personal_data(frame(spark, rows_of(texts)), "key").collect()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], DOC_SCHEMA), "key").count() == 0


def test_every_entity_gets_a_surrogate(spark):
    # made-up names: more of one short format than it has surrogates, letters of other scripts, and an address of signs
    names = [f"{c}a" for c in "BCDFGHJKLMNPRSTVWZ"] + ["Անի", "Żółć"]
    texts = [f"Mr {name}" for name in names] + ["-@-.-"]
    got = [r.text for r in replace_personal_data(frame(spark, rows_of(texts)), "key").orderBy("doc_id").collect()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)
    assert all(re.fullmatch(r"Mr [A-Z][a-z]*a", text) for text in got[:18])
    assert re.fullmatch(r"Mr [Ա-Ֆ][ա-ֆ]{2}", got[18]) and re.fullmatch(r"-[a-z]+@-\.-", got[20])


def test_full_names_later_mentions_and_national_numbers(spark):
    # all people and numbers here are made up
    texts = [
        "Mr John Smith met Prof. Dr. Keller. Smith's phone is (743) 555-3824; SMITH left with Keller.",
        "Smith and Keller are trades. On 01-02-2023 or 01/02/2023 call 743-555-3824 or 020 7946 0958.",
    ]
    got = replace_personal_data(frame(spark, rows_of(texts)), "key").orderBy("doc_id").collect()
    first = re.fullmatch(
        r"Mr ([A-Z][a-z]{3}) ([A-Z][a-z]{4}) met Prof\. Dr\. ([A-Z][a-z]{5})\. \2's phone is \((7\d\d)\) (\d{3})-(\d{4}); ([A-Z]{5}) left with \3\.",
        got[0].text,
    )
    john, smith, keller, *phone, loud = first.groups()
    assert john != "John" and smith != "Smith" and keller != "Keller" and loud == smith.upper()
    assert got[0].n_replaced == 7
    assert got[1].text.startswith(f"Smith and Keller are trades. On 01-02-2023 or 01/02/2023 call {'-'.join(phone)} or 0")
    assert "020 7946 0958" not in got[1].text and got[1].n_replaced == 2
