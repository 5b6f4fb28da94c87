"""Property checks: the Spark expressions against plain-Python statements of the rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.functions import PRICE_BAND_EDGES, lenient_int, price_band

_SPACE = " \t\n\r\f\x0b"
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def lenient_rule(text):
    if text is None:
        return None
    body = text.strip(_SPACE)
    if not _NUMBER.fullmatch(body):
        return None
    value = int(body.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def band_rule(price):
    if price is None or math.isnan(price):
        return len(PRICE_BAND_EDGES) + 1
    for band, edge in enumerate(PRICE_BAND_EDGES, start=1):
        if price <= edge:
            return band
    return len(PRICE_BAND_EDGES) + 1


texts = st.one_of(
    st.none(),
    st.text(alphabet=list("0123456789+-. eEx\t\n") + ["١", "٣"], max_size=14),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.builds(lambda a, b, s: f"{s}{a}.{b}", st.integers(0, 10**12), st.integers(0, 999), st.sampled_from(["", "-", " "])),
)

prices = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True),
    st.sampled_from([float(e) for e in PRICE_BAND_EDGES]),
    st.integers(-50, 20000).map(lambda c: c / 100),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=40))
def test_lenient_int_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(lenient_int("s")).collect()]
    assert got == [lenient_rule(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(prices, min_size=1, max_size=40))
def test_price_band_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p double")
    got = [r[0] for r in df.orderBy("i").select(price_band("p")).collect()]
    assert got == [band_rule(v) for v in values]
