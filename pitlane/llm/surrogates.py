"""Replace personal data by surrogates that keep its type, script and format.

Found are e-mail addresses, phone numbers, card numbers, IPv4 addresses and names after a form of address. All
capitalised words that follow one are names, and so they are wherever else the same document has them.
The same person, number or address gets the same surrogate throughout the corpus, however it is spaced or
capitalised, and different ones get different surrogates. Surrogates come from a keyed hash; each is checked
against all others and against all originals, and drawn again if it is taken. What still waits after a few
draws gets a longer surrogate, so there are enough for any number of entities.

Everything is a column expression. Only documents that hold personal data are shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import documents, staged

#: Forms of address stay in the text, so a surrogate name keeps its gender.
TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Dra|Господин|Госпожа|Доктор|Профессор"
)
#: A capitalised word that is no form of address, without the ending of a genitive.
NAME = rf"(?<!\p{{L}})(?!(?:{TITLES})(?!\p{{L}}))\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{L}})(?!s(?!\p{{L}})))+"
NAMES = rf"(?<=(?<!\p{{L}})(?:{TITLES})\.? )(?:\p{{Lu}}\. ?)*{NAME}(?: (?:\p{{Lu}}\. ?)*{NAME})*"
ENTITY = "|".join([
    r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)",
    r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w])",
    # national phone numbers: area code in brackets, three groups, or a leading zero and nine digits or more
    r"(?<![\w.+-])\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    r"(?<![\w.+-])(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}(?![\w-])",
    r"(?<![\w.+-])(?=0(?:[ /]?\d){8,11}(?![\w/-]))0\d{1,4}[ /]\d{2,4}(?: ?\d{2,4}){1,4}(?![\w/-])",
])
#: First and last letter of the alphabets that surrogates are written in, besides digits.
ALPHABETS = ("az", "àö", "ая", "αω", "աֆ")
#: Alphabets for the other letters of a script; Latin ones stand for those of all further scripts.
SCRIPTS = {"Cyrillic": "ая", "Greek": "αω", "Armenian": "աֆ", "Alphabetic": "az"}
#: Draws of the original's length; each later one is a character longer.
SHORT_DRAWS = 6


def _kind(found: str) -> Column:
    entity = F.col(found)
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^[+(]"), "phone")
        .when(entity.rlike(r"^\d"), F.when(F.length(F.regexp_replace(entity, r"[^\d]", "")) < 13, "phone").otherwise("card"))
        .otherwise("name")
    )


def _surrogate(key: str, draw: int) -> Column:
    """A surrogate of ``who`` from a keyed hash of each of its places.

    Separators stay, and so do the first digit of a number, the last part of a host name and the final a,
    Latin or Cyrillic, that often marks a woman's name.
    """
    secret = key.replace("\\", "\\\\").replace("'", "\\'")
    number = f"cast(conv(substring(sha2(concat_ws(':', '{secret}', '{draw}', at, who), 256), 1, 12), 16, 10) as bigint)"
    ranges = [(f"c between '{a}' and '{z}'", a, z) for a, z in ALPHABETS]
    ranges += [(f"c rlike '\\\\p{{Is{script}}}'", a, z) for script, (a, z) in SCRIPTS.items()]
    letters = " ".join(
        f"when {test} then decode(unhex(lpad(hex({ord(a)} + {number} % {ord(z) - ord(a) + 1}), 4, '0')), 'UTF-16BE')"
        for test, a, z in ranges
    )
    # more characters like the first, or letters if it is a sign
    more = max(0, draw + 1 - SHORT_DRAWS)
    like = "if(substring(who, 1, 1) rlike '[\\\\p{L}0-9]', substring(who, 1, 1), 'a')"
    model = f"concat(substring(who, 1, 1), repeat({like}, {more}), substring(who, 2))"
    last = (
        f"length(who) + {more} - if(kind = 'email', length(substring_index(who, '.', -1)), "
        "if(kind = 'name' and right(who, 1) in ('a', 'а'), 1, 0))"
    )
    first = "if(kind in ('phone', 'card'), 1, 0)"
    scrambled = (
        f"array_join(transform(split({model}, ''), (c, at) -> case when at < {first} or at >= {last} then c "
        f"when c between '0' and '9' then cast({number} % 10 as string) {letters} else c end), '')"
    )
    address = f"array_join(transform(sequence(1, 4), at -> cast(1 + {number} % {999 if more else 254} as string)), '.')"
    return F.expr(f"if(kind = 'ip', {address}, {scrambled})")


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``who`` and ``stand_in``: no two alike, and none that is somebody else in the corpus."""
    taken, waiting = None, entities
    originals = entities.select("kind", F.col("who").alias("stand_in"))
    for draw in count():
        drawn = waiting.withColumn("stand_in", _surrogate(key, draw))
        free = drawn.join(originals, ["kind", "stand_in"], "left_anti")
        if taken is not None:
            free = free.join(taken.select("kind", "stand_in"), ["kind", "stand_in"], "left_anti")
        given = staged(free.groupBy("kind", "stand_in").agg(F.min("who").alias("who")), "surrogates")
        taken = given if taken is None else taken.unionByName(given)
        waiting = staged(waiting.join(given, ["kind", "who"], "left_anti"), "entities")
        if waiting.isEmpty():
            return taken


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns with surrogates in the text, and ``n_replaced``, the number of places changed.

    Texts without personal data, null and empty ones included, stay as they are. Rows may repeat and ids may
    be missing. An earlier column named ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    text, places = F.col(text_col), f"{ENTITY}|{NAME}"
    # nothing is found without a digit, an at sign or a form of address, which is much faster to see
    hint = text.rlike("[0-9@]")
    for title in TITLES.split("|"):
        hint = hint | text.contains(f"{title} ") | text.contains(f"{title}. ")
    holds = F.coalesce(hint & text.rlike(f"{ENTITY}|{NAMES}"), F.lit(False))
    named = F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(NAMES), F.lit(0)), lambda names: F.regexp_extract_all(names, F.lit(NAME), F.lit(0))
    ))
    listed = F.concat(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), named, F.transform(named, F.upper), F.transform(named, F.initcap))
    found = docs.filter(holds).select(F.col(id_col).alias("id"), F.explode(F.array_distinct(listed)).alias("found"))
    found = found.withColumn("kind", _kind("found"))
    plain = F.when(F.col("kind").isin("phone", "card"), F.regexp_replace("found", r"[^\d]", "")).otherwise(F.lower("found"))
    found = staged(found.withColumn("who", plain), "personal-data")
    surrogates = _distinct_surrogates(found.select("kind", "who").distinct(), key)
    # letters and digits of the surrogate are put in the places of the original's, with its capitals; what a longer
    # one has besides follows the first character, or the last digit
    filled = F.expr(
        r"""case when kind = 'ip' then stand_in
            when kind in ('phone', 'card') then concat(array_join(transform(split(found, ''), (c, at) -> case
                when c not between '0' and '9' then c
                else substring(stand_in, length(regexp_replace(substring(found, 1, at + 1), '[^0-9]', '')), 1) end), ''),
                substring(stand_in, length(who) + 1))
            else array_join(transform(split(stand_in, ''), (c, at) -> if(
                substring(found, if(at = 0, 1, greatest(2, at + 1 - length(stand_in) + length(found))), 1)
                <> lower(substring(found, if(at = 0, 1, greatest(2, at + 1 - length(stand_in) + length(found))), 1)),
                upper(c), c)), '') end"""
    )
    by_doc = (
        found.join(surrogates, ["kind", "who"])
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_set(F.struct("found", filled.alias("stand_in")))).alias("_stand_ins"))
    )
    names = docs.columns
    changed = docs.filter(holds).join(by_doc, F.col(id_col).eqNullSafe(F.col("id")))
    changed = changed.withColumns({
        "_found": F.regexp_extract_all(text, F.lit(places), F.lit(0)), "_between": F.split(text, places, -1)
    })
    joined = F.expr("array_join(transform(_between, (x, at) -> concat(x, coalesce(_stand_ins[get(_found, at)], get(_found, at), ''))), '')")
    replaced = F.expr("size(filter(_found, x -> map_contains_key(_stand_ins, x)))")
    changed = changed.select(
        *[joined.alias(c) if c == text_col else docs[c] for c in names], replaced.cast("bigint").alias("n_replaced")
    )
    return docs.filter(~holds).withColumn("n_replaced", F.lit(0).cast("bigint")).unionByName(changed)


def private_documents(spark: SparkSession, data_dir: str, key: str = "pitlane") -> DataFrame:
    """Every document with its personal data replaced; pass a key of your own to keep surrogates untraceable."""
    return replace_personal_data(documents(spark, data_dir).select("doc_id", "text"), key)
