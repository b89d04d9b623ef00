"""Column expressions: dates, seeded draws, text normal forms, rendering, digests, JSON checks."""

from quayside.functions.columns import (
    ISO_DAY_SHAPE,
    cell_text,
    date_offset,
    day_text_failure,
    format_date,
    iso_day,
    micros_between,
    nfc,
    ntz_literal,
    normal_text,
    render_line,
    row_digest,
    seconds_between,
    seeded_hash,
    seeded_int,
    seeded_unit,
)

__all__ = [
    "ISO_DAY_SHAPE",
    "cell_text",
    "date_offset",
    "day_text_failure",
    "format_date",
    "iso_day",
    "micros_between",
    "nfc",
    "ntz_literal",
    "normal_text",
    "render_line",
    "row_digest",
    "seconds_between",
    "seeded_hash",
    "seeded_int",
    "seeded_unit",
]
