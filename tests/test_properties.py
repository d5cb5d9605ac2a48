"""Properties checked on generated input: token counts and partition-independent top-k."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from showreel.functions import n_tokens, n_words, parse_decimal
from showreel.operators.ranking import top_k

LINE = st.text(alphabet=st.sampled_from(list("ab \t.é界")), max_size=30)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_tokens_are_spaces_plus_one_and_words_are_non_empty_pieces(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in df.select(n_tokens(F.col("value")), n_words(F.col("value"))).collect()]
    want = [(v.count(" ") + 1, len([t for t in v.split(" ") if t])) for v in lines]
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 5))), max_size=60),
    st.integers(0, 12),
    st.integers(1, 5),
)
def test_top_k_does_not_depend_on_partitioning(spark, rows, k, parts):
    rows = [(i, s) for i, (_, s) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id int, s int")
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    got = [tuple(r) for r in top_k(df.repartition(parts), order, k).collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[:k]
    assert got == want


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), max_size=20))
def test_decimal_text_reads_back_as_the_number(spark, values):
    df = spark.createDataFrame([(f" {v!r}\t",) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [float(repr(v)) for v in values]
