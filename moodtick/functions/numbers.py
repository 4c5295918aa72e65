"""Numbers held as text, and decimals at the key-value store boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_DECIMAL = "decimal(38,18)"
# A decimal number with an optional exponent, or infinity; a cast alone would also take "3f" and "0x1p3".
NUMBER_REGEX = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(text: Column | str) -> Column:
    """Text as a double; NULL when NULL, empty, non-numeric or NaN.  Exponent form is numeric."""
    t = _col(text).cast("string")
    return F.when(t.rlike(NUMBER_REGEX), t.try_cast("double"))


def to_whole(text: Column | str) -> Column:
    """Text as a whole number (BIGINT); NULL when it is not one."""
    t = _col(text)
    d = to_double(t)
    exact = t.try_cast("long")
    integral = F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), d.cast("long"))
    return F.coalesce(exact, integral)


def is_finite_number(text: Column | str) -> Column:
    """True when the text is a finite number."""
    d = to_double(text)
    return d.isNotNull() & (F.abs(d) != F.lit(float("inf")))


def is_whole_number(text: Column | str) -> Column:
    return to_whole(text).isNotNull()


def to_store_decimal(x: Column | str) -> Column:
    """A double as the shortest decimal text that reads back as it, held as
    DECIMAL(38,18) (half up beyond 18 places); NULL stays NULL."""
    return _col(x).cast("string").try_cast(STORE_DECIMAL)


def from_store_decimal(x: Column | str) -> Column:
    return _col(x).cast("double")


def _without_decimals(t):
    from pyspark.sql.types import ArrayType, DecimalType, DoubleType, MapType, StructField, StructType
    if isinstance(t, DecimalType):
        return DoubleType()
    if isinstance(t, ArrayType):
        return ArrayType(_without_decimals(t.elementType), t.containsNull)
    if isinstance(t, MapType):
        return MapType(_without_decimals(t.keyType), _without_decimals(t.valueType), t.valueContainsNull)
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _without_decimals(f.dataType), f.nullable) for f in t.fields])
    return t


def decimals_to_double(df):
    """Every decimal in ``df``, at any depth of structs, arrays and maps, read back as a double."""
    return df.select(*[F.col(f.name).cast(_without_decimals(f.dataType)).alias(f.name) for f in df.schema.fields])
