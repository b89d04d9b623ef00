"""Column expressions used across the jobs.

Everything here is a native Spark expression evaluated in the JVM; no
function runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Shape of a strict ISO calendar day: four digits, '-', two digits, '-', two digits.
ISO_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates

def iso_day(text: ColumnOrName) -> Column:
    """The date a text names when it is exactly a valid ``yyyy-MM-dd`` day, else null.

    Leading or trailing spaces, other separators, unpadded parts and days that
    do not exist (2019-02-30) all give null. The length test guards against a
    trailing line break, which ``$`` in a Java regex would let through.
    """
    t = _col(text)
    shaped = t.rlike(ISO_DAY_SHAPE) & (F.length(t) == 10)
    # on text of exactly this shape a plain cast parses the same day, and faster
    return F.when(shaped, t.try_cast("date"))


def day_text_failure(text: ColumnOrName) -> Column:
    """Why a date text is not a strict ISO day: null, empty, bad_day or bad_format.

    Null when the text passes.
    """
    t = _col(text)
    shaped = t.rlike(ISO_DAY_SHAPE) & (F.length(t) == 10)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(shaped & t.try_cast("date").isNull(), F.lit("bad_day"))
        .when(~shaped, F.lit("bad_format"))
    )


def date_offset(day: ColumnOrName, days: ColumnOrName) -> Column:
    """A date plus a whole number of days, across month and year ends."""
    return F.date_add(_col(day), _col(days).cast("int"))


def format_date(value: ColumnOrName) -> Column:
    """A date or timestamp as ISO day text ``yyyy-MM-dd``, without any zone shift."""
    return F.date_format(_col(value), "yyyy-MM-dd")


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text, with no time-zone shift."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from start to end; works on timestamps with and without zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds from start to end with microsecond precision, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


# ---------------------------------------------------------------- seeded draws

def seeded_hash(seed: int, name: str, row_id: ColumnOrName) -> Column:
    """A 64-bit hash of (seed, name, row id): the same for a row however data is split."""
    return F.xxhash64(F.lit(str(seed)), F.lit(name), _col(row_id))


def seeded_int(seed: int, name: str, row_id: ColumnOrName, lo: int, hi: int) -> Column:
    """A repeatable uniform integer in ``lo..hi`` (both included) for each row id.

    The value depends only on seed, column name and row id, never on the
    partition a row lands in, unlike ``rand(seed)``.
    """
    if hi < lo:
        raise ValueError(f"empty range {lo}..{hi}")
    width = hi - lo + 1
    return (F.lit(lo).cast("bigint") + F.pmod(seeded_hash(seed, name, row_id), F.lit(width).cast("bigint"))).cast("bigint")


def seeded_unit(seed: int, *parts: ColumnOrName) -> Column:
    """A repeatable uniform double in [0, 1) from a seed and some row-identifying columns."""
    h = F.xxhash64(F.lit(str(seed)), *[_col(p) for p in parts])
    return F.pmod(h, F.lit(1 << 53).cast("bigint")).cast("double") / F.lit(float(1 << 53))


# ---------------------------------------------------------------- text

def nfc(text: ColumnOrName) -> Column:
    """Unicode NFC of each text (composed accents), null kept as null.

    Runs in the JVM: Spark ships ICU4J (it backs string collations), and the
    built-in ``java_method`` calls its static canonical composition, so no
    Python worker is involved.
    """
    t = _col(text)
    return F.when(t.isNotNull(), F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"),
                                                 F.lit("compose"), t, F.lit(False)).cast("string"))


def normal_text(text: ColumnOrName) -> Column:
    """Normal form used to compare names and cities.

    Unicode NFC, white space trimmed at both ends, inner runs of white space
    (spaces, tabs, line breaks) made one space, then lower case. Null stays null.
    """
    t = nfc(_col(text))
    return F.lower(F.trim(F.regexp_replace(t, r"\s+", " ")))


# ---------------------------------------------------------------- rendering

def cell_text(value: ColumnOrName) -> Column:
    """A value as text: integers in decimal, text as is, null kept as null."""
    return _col(value).cast("string")


def render_line(columns: list[ColumnOrName]) -> Column:
    """Values joined by a single tab, null as empty text, nothing quoted or escaped.

    Each value is made non-null first, because ``concat_ws`` skips nulls and
    would shift the later fields.
    """
    return F.concat_ws("\t", *[F.coalesce(cell_text(c), F.lit("")) for c in columns])


# ---------------------------------------------------------------- row digests

#: Nested values written out whole: microseconds and null fields included.
_WHOLE_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    return isinstance(dtype, T.MapType) or (isinstance(dtype, T.StructType) and any(_has_map(f.dataType) for f in dtype.fields))


def _without_maps(c: Column, dtype: T.DataType) -> Column:
    """The value with every map, at any depth, as an array of its entries in the order of their keys."""
    if not _has_map(dtype):
        return c
    if isinstance(dtype, T.MapType):
        entry = lambda e: F.struct(_without_maps(e["key"], dtype.keyType).alias("key"), _without_maps(e["value"], dtype.valueType).alias("value"))
        return F.array_sort(F.transform(F.map_entries(c), entry))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _without_maps(e, dtype.elementType))
    fields = F.struct(*[_without_maps(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields])
    return F.when(c.isNotNull(), fields)


def _hashable(c: Column, dtype: T.DataType) -> Column:
    """Turn a column into something Spark's hash functions accept, keeping its content."""
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        return F.to_json(_without_maps(c, dtype), _WHOLE_JSON)
    return c


def row_digest(schema: T.StructType, salt: int) -> Column:
    """A 64-bit digest of a whole row.

    Each column contributes a null flag and its value, so ``(null, 'a')`` and
    ``('a', null)`` differ even though Spark's hashes skip null values. Text is
    hashed byte for byte and timestamps to the microsecond. Different salts give
    independent digests.
    """
    parts: list[Column] = [F.lit(salt)]
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        parts.append(c.isNull())
        parts.append(_hashable(c, field.dataType))
    return F.xxhash64(*parts)
