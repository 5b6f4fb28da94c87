"""Column expressions: price total, lenient integer reading, price bands.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.  Each Spark expression has a twin
that renders the same rule as SQL text, used by the tests' DuckDB checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper edges of the recommender's price bands, in currency units.  A price p
# falls in band k when edges[k-2] < p <= edges[k-1]; p <= 10 is band 1 and
# anything above the last edge (or null / NaN) is band len(edges) + 1 = 16.
PRICE_BAND_EDGES: tuple[int, ...] = tuple(range(10, 151, 10))

# Text accepted by the lenient integer reading once surrounding white space is
# removed: optional sign, digits, optionally a dot and more digits.
_LENIENT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGER_PART = r"^[+-]?[0-9]+"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def price_total(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight as a double, unrounded, named ``price_total``."""
    return (_col(price) + _col(freight)).alias("price_total")


def lenient_int(column: str | Column, data_type: T.DataType | None = None) -> Column:
    """Read a value as a 32-bit integer without ever failing.

    Text is stripped of surrounding white space; an optional sign, digits and
    an optional dot-fraction give the integer part (fraction dropped toward
    zero) when it fits an int.  Anything else - empty text, words, exponents,
    overflow, null - gives null.  Integral inputs are range-checked and
    fractional inputs truncated toward zero, the same rule applied to numbers.
    """
    c = _col(column)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast("int")
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(~F.isnan(c.cast("double")), c.try_cast("int"))
    text = F.regexp_replace(c.cast("string"), _SURROUNDING_SPACE, "")
    return F.when(
        text.rlike(_LENIENT_NUMBER),
        F.regexp_extract(text, _INTEGER_PART, 0).try_cast("int"),
    )


def lenient_int_sql(expr: str) -> str:
    """The lenient integer rule for a text expression, as DuckDB SQL."""
    text = f"regexp_replace({expr}, '{_SURROUNDING_SPACE}', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({text}, '{_LENIENT_NUMBER}') "
        f"THEN TRY_CAST(regexp_extract({text}, '{_INTEGER_PART}') AS INTEGER) END"
    )


def price_band(price: str | Column = "price", edges: Sequence[float] = PRICE_BAND_EDGES) -> Column:
    """Band number of a price, closed on the right: ``p <= edges[0]`` is 1.

    Built as one CASE chain from the edge list.  Null and NaN fail every test
    (Spark orders NaN above all numbers), so they land in the last band.
    """
    c = _col(price)
    bands = list(enumerate(edges, start=1))
    expr = F.when(c <= F.lit(float(bands[0][1])), F.lit(1))
    for band, edge in bands[1:]:
        expr = expr.when(c <= F.lit(float(edge)), F.lit(band))
    return expr.otherwise(F.lit(len(edges) + 1))


def price_band_sql(expr: str, edges: Sequence[float] = PRICE_BAND_EDGES) -> str:
    """The price band rule as SQL text."""
    arms = " ".join(f"WHEN {expr} <= {float(e)!r} THEN {i}" for i, e in enumerate(edges, 1))
    return f"CASE {arms} ELSE {len(edges) + 1} END"


def complete_row(schema: T.StructType, columns: Iterable[str] | None = None) -> Column:
    """True where no column is null and no floating-point column is NaN.

    Written as explicit ``IS NOT NULL`` terms (rather than ``dropna``) so that
    the terms reach the Parquet scan as pushed filters.
    """
    names = list(columns) if columns is not None else schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    terms = []
    for name in names:
        c = F.col(name)
        terms.append(c.isNotNull())
        if isinstance(types[name], (T.FloatType, T.DoubleType)):
            terms.append(~F.isnan(c))
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
