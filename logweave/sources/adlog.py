"""The ad-bidding log: 85 comma-separated positional fields per line.

Lines are split once into an array (``split(line, ',', -1)`` keeps trailing empty fields),
lines with fewer than 85 fields are dropped, extra fields are ignored, and every field is typed
by one projection.  Integer and double fields are parsed leniently: text the JVM number parsers
reject becomes 0 or 0.0, so parsed rows never hold NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweave.functions.values import finite_double, lenient_as, lenient_int

# The 85 fields of a bidding-log line and their types, in position order.
AD_LOG_FIELDS = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

AD_LOG_FIELD_COUNT = len(AD_LOG_FIELDS)


def typed_fields(fields: Column) -> list[Column]:
    """The 85 typed, named columns read from a field array."""
    return [lenient_as(F.get(fields, i), kind).alias(name) for i, (name, kind) in enumerate(AD_LOG_FIELDS)]


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, counted without splitting the line."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def parse_ad_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bidding events from raw lines; short lines are dropped, repeated lines stay.

    The columns ``keep`` of ``lines`` come first.

    The length test counts commas, so the filter does not split the line; the kept lines are
    split once and only the fields a downstream plan uses are materialised (Catalyst prunes
    the others).
    """
    line = F.col(line_col)
    kept = lines.where(field_count(line) >= AD_LOG_FIELD_COUNT)
    # The split is produced by a one-row generator: the optimizer pushes later filters on the
    # typed fields down to the generator but not through it, so it never copies the split of a
    # long line into each predicate.
    fields = kept.select(*keep, F.inline(F.array(F.struct(F.split(line, ",", -1).alias("_f")))))
    return fields.select(*keep, *typed_fields(F.col("_f")))


def load_clean(lines: DataFrame, table: str, aside: str, line_col: str = "line") -> list[tuple]:
    """Load raw lines as a table of clean values and report what had to be repaired.

    Writes the 85 typed columns at ``table``, which must not exist, and the lines with fewer fields, unchanged,
    at ``aside``.  A numeric field keeps 32-bit integers or finite decimal numbers; anything else becomes 0.
    Returns ``(position, field, type, empty, repaired, total)`` for each numeric field, gathered while the
    table is written: how many values were empty, how many others were lost, and the sum of those kept.
    """
    line = F.col(line_col)
    lines.where(field_count(line) < AD_LOG_FIELD_COUNT).select(line_col).write.parquet(aside)
    kept = lines.where(field_count(line) >= AD_LOG_FIELD_COUNT)
    fields = kept.select(F.inline(F.array(F.struct(F.split(line, ",", -1).alias("_f")))))
    text = lambda i: F.get(F.col("_f"), i)
    strict = {"int": lambda c: lenient_int(c, None), "double": finite_double, "string": lambda c: c}
    typed = fields.select("_f", *(strict[kind](text(i)).alias(name) for i, (name, kind) in enumerate(AD_LOG_FIELDS)))
    numeric = [(i, name, kind) for i, (name, kind) in enumerate(AD_LOG_FIELDS) if kind != "string"]
    observation = Observation("repairs")
    measures = []
    for i, name, _ in numeric:
        lost = F.col(name).isNull() & (text(i) != "")
        measures += [F.count_if(text(i) == "").alias(f"{name}_empty"), F.count_if(lost).alias(f"{name}_repaired"),
                     F.coalesce(F.sum(F.col(name).cast("double")), F.lit(0.0)).alias(f"{name}_total")]
    observed = typed.observe(observation, *measures).drop("_f")
    observed.fillna(0, [name for _, name, _ in numeric]).write.mode("errorifexists").parquet(table)
    found = observation.get
    return [(i, name, kind.upper(), found[f"{name}_empty"], found[f"{name}_repaired"], found[f"{name}_total"])
            for i, name, kind in numeric]
