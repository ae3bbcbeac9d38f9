"""The count-record parser agrees with a plain statement of the rule on random lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaar.sources.counts import parse_records

VALUE = re.compile(r" *[+-]?[0-9]+ *")


def expected(line):
    if "\t" not in line:
        return None
    key, value = line.split("\t", 1)
    if not VALUE.fullmatch(value):
        return None
    n = int(value.strip())
    if not -(2 ** 63) <= n < 2 ** 63:
        return None
    return key, n


pieces = st.sampled_from(["a", "Word", "é", " ", "\t", "+", "-", "0", "7", "42", "3.0", "1_0", "x",
                          "99999999999999999999", ""])
lines = st.lists(pieces, min_size=0, max_size=6).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_parser_matches_rule(spark, batch):
    df = spark.createDataFrame([("s", v) for v in batch], "shard string, value string")
    got = sorted((r.word, r["count"]) for r in parse_records(df).collect())
    want = sorted(e for e in map(expected, batch) if e is not None)
    assert got == want
