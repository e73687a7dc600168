"""Parsers for the delimited and JSON text logs: ad clicks, web access, CDN and top-ups.

Each parser splits a line once into an array and reads fields by position with ``get`` (NULL
past the end), so short lines never raise.  Separators are literal characters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import digits_to_long


def split_fields(line: Column, sep: str) -> Column:
    """Split at a literal separator, keeping trailing empty fields."""
    return F.split(line, re.escape(sep), -1)


def with_fields(lines: DataFrame, sep: str, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``_f``, the line split once at ``sep``.

    The split comes from a one-row generator, so filters on the fields (such as a minimum field
    count) are applied to the array instead of being rewritten into fresh splits of the line.
    """
    split = split_fields(F.col(line_col), sep)
    return lines.select(*keep, F.inline(F.array(F.struct(split.alias("_f")))))


def parse_delimited(lines: DataFrame, sep: str, fields: Sequence[tuple[int, str, str]],
                    min_fields: int = 0, line_col: str = "line") -> DataFrame:
    """Named, typed columns from positional fields of delimited lines.

    ``fields`` lists ``(position, name, type)``; ``type`` is ``string`` (verbatim), ``bigint``
    (all digits, else NULL) or any Spark type for a lenient ``try_cast``.  Lines with fewer than
    ``min_fields`` fields are dropped.
    """
    staged = with_fields(lines, sep, line_col)
    if min_fields:
        staged = staged.where(F.size("_f") >= min_fields)
    cols = []
    for pos, name, kind in fields:
        value = F.get(F.col("_f"), pos)
        if kind == "bigint":
            value = digits_to_long(value)
        elif kind != "string":
            value = value.try_cast(kind)
        cols.append(value.alias(name))
    return staged.select(*cols)


# --- ad clicks: epoch ms, province, city, user id, ad id (tab-separated) -------------------

def parse_ad_clicks(lines: DataFrame) -> DataFrame:
    """``(epoch_ms, province, city, user_id, ad_id)`` for lines with at least 5 fields.

    Numbers are read only when all digits (else NULL); texts are verbatim, so an ad id holding
    ``_`` stays whole.
    """
    return parse_delimited(lines, "\t", [(0, "epoch_ms", "bigint"), (1, "province", "string"),
                                         (2, "city", "string"), (3, "user_id", "bigint"),
                                         (4, "ad_id", "string")], min_fields=5)


def timed_clicks(lines: DataFrame) -> DataFrame:
    """Parsed clicks whose time field is valid epoch milliseconds."""
    return parse_ad_clicks(lines).where(F.col("epoch_ms").isNotNull())


# --- web access log: time|ip|url|agent|referer| ---------------------------------------------

def parse_http_log(lines: DataFrame) -> DataFrame:
    """``(time, ip, url)`` verbatim from pipe-separated lines with at least 3 fields."""
    return parse_delimited(lines, "|", [(0, "time", "string"), (1, "ip", "string"),
                                        (2, "url", "string")], min_fields=3)


# --- CDN access log (space-separated, combined log format) ---------------------------------

VIDEO_PATTERN = r"([0-9]+)\.mp4"


def cdn_video(line: Column) -> Column:
    """Digits right before the first ``.mp4`` that follows at least one digit; NULL if none."""
    found = F.regexp_extract(line, VIDEO_PATTERN, 1)
    return F.when(found != "", found)


def cdn_client(line: Column) -> Column:
    """Text before the first space (the client address)."""
    return F.substring_index(line, " ", 1)


def parse_cdn_log(lines: DataFrame, min_fields: int = 10) -> DataFrame:
    """``(ip, hour, video, status, bytes)`` for lines with at least ``min_fields`` fields.

    ``hour`` is the two characters after the first ``:`` of field 3 (local time as written, any
    year); ``bytes`` is field 9 when all digits, else NULL.
    """
    line = F.col("line")
    staged = with_fields(lines, " ", keep=("line",)).where(F.size("_f") >= min_fields)
    stamp = F.get(F.col("_f"), 3)
    hour = F.when(F.instr(stamp, ":") > 0, F.substring(stamp, F.instr(stamp, ":") + 1, 2))
    return staged.select(
        F.get(F.col("_f"), 0).alias("ip"), hour.alias("hour"), cdn_video(line).alias("video"),
        F.get(F.col("_f"), 8).alias("status"), digits_to_long(F.get(F.col("_f"), 9)).alias("bytes"))


# --- top-up log: one JSON object per line ---------------------------------------------------

def _json_text(doc: Column, key: str) -> Column:
    """A top-level value as text: strings verbatim, numbers as written; NULL when absent."""
    return F.try_variant_get(doc, f"$.{key}", "string")


def _json_integer(doc: Column, key: str) -> Column:
    """An integer written as a JSON number or as a string of digits; NULL otherwise."""
    text = _json_text(doc, key)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def parse_recharges(lines: DataFrame) -> DataFrame:
    """``(phone, money, status, terminal, province)`` from JSON lines that parse.

    Texts are verbatim; money and status are integers whether written as numbers or as digit
    strings (NULL otherwise).  Lines that are not a JSON object are skipped.
    """
    doc = F.try_parse_json(F.col("line"))
    parsed = lines.select(doc.alias("_doc")).where(
        F.col("_doc").isNotNull() & F.schema_of_variant(F.col("_doc")).startswith("OBJECT"))
    d = F.col("_doc")
    return parsed.select(
        _json_text(d, "phoneNum").alias("phone"), _json_integer(d, "money").alias("money"),
        _json_integer(d, "status").alias("status"), _json_text(d, "terminal").alias("terminal"),
        _json_text(d, "province").alias("province"))

