"""Property test: Spark's duration parsing against a direct statement of the rules in Python.

The strings are generated (well-formed, truncated, padded, signed and junk variants alike).
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitlane.functions import durations as d

STRICT = re.compile(r"([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)\.([0-9]{3})")
LENIENT = re.compile(r"([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)(\.([0-9]+))?")


def expected_millis(text, strict):
    if text is None:
        return None
    m = (STRICT if strict else LENIENT).match(text)
    if not m or not text.isascii():
        return None
    days, hours, minutes, seconds = (int(g) for g in m.groups()[:4])
    frac = m.group(5) if strict else (m.group(6) or "")
    return ((days * 24 + hours) * 60 + minutes) * 60000 + seconds * 1000 + int((frac + "000")[:3])


digits = st.text("0123456789", min_size=1, max_size=3)
well_formed = st.builds(
    lambda dd, hh, mm, ss, frac, tail: f"{dd} days {hh}:{mm}:{ss}{frac}{tail}",
    digits, digits, digits, digits,
    st.one_of(st.just(""), st.just("."), st.text("0123456789", min_size=1, max_size=9).map(lambda f: "." + f)),
    st.sampled_from(["", " ", "x", "000", "+1"]),
)
texts = st.one_of(well_formed, well_formed.map(lambda t: " " + t), well_formed.map(lambda t: "-" + t), st.text(max_size=12), st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=300))
def test_parsing_matches_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", d.lap_time_millis("t", True).alias("s"), d.lap_time_millis("t", False).alias("l")).collect()
    for r in rows:
        assert r.s == expected_millis(r.t, True), r.t
        assert r.l == expected_millis(r.t, False), r.t
