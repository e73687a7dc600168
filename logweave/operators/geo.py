"""Geographic enrichment: geohash cells, stored reverse-geocoder replies and the area cache."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.geohash import geohash, geohash_of_cells, quantised
from logweave.functions.values import lenient_double

# The service area: events outside it get no cell.  Bounds are inclusive.
SERVICE_AREA = {"lon_min": 73.0, "lon_max": 135.0, "lat_min": 3.0, "lat_max": 54.0}


def geo_cell(lon_text="long", lat_text="lat", precision: int = 8, bounds: dict | None = None) -> Column:
    """Geohash cell of the event's coordinates, NULL outside the service area.

    Coordinates are text in the log and parse leniently (bad text is 0.0, so it falls outside).
    ``bounds=None`` uses the service area; pass ``{}`` to disable the check.
    """
    lon = lenient_double(F.col(lon_text) if isinstance(lon_text, str) else lon_text)
    lat = lenient_double(F.col(lat_text) if isinstance(lat_text, str) else lat_text)
    b = SERVICE_AREA if bounds is None else bounds
    inside = F.lit(True)
    if b:
        # NaN compares above every number in Spark, so it must be excluded explicitly.
        inside = (~F.isnan(lon) & ~F.isnan(lat)
                  & (lon >= b["lon_min"]) & (lon <= b["lon_max"])
                  & (lat >= b["lat_min"]) & (lat <= b["lat_max"]))
    return F.when(inside, geohash(lon, lat, precision))


def with_geo_cell(events: DataFrame, precision: int = 8, name: str = "cell", bounds: dict | None = None) -> DataFrame:
    """Add the geohash cell of each event's ``long``/``lat`` text (NULL outside the area).

    The parsed coordinates and their cell numbers are produced by one-row generators, so the
    geohash's many references to them read plain columns and filters on the cell are not
    rewritten into copies of the whole parse.
    """
    lon, lat = lenient_double(F.col("long")), lenient_double(F.col("lat"))
    b = SERVICE_AREA if bounds is None else bounds
    staged = events.select("*", F.inline(F.array(F.struct(lon.alias("_lon"), lat.alias("_lat")))))
    lon, lat = F.col("_lon"), F.col("_lat")
    inside = F.lit(True)
    if b:
        inside = (~F.isnan(lon) & ~F.isnan(lat) & (lon >= b["lon_min"]) & (lon <= b["lon_max"])
                  & (lat >= b["lat_min"]) & (lat <= b["lat_max"]))
    qlon, qlat = quantised(lon, lat, precision)
    staged = staged.select("*", F.inline(F.array(F.struct(
        inside.alias("_in"), qlon.alias("_qlon"), qlat.alias("_qlat")))))
    cell = F.when(F.col("_in"), geohash_of_cells(F.col("_qlon"), F.col("_qlat"), precision))
    return staged.withColumn(name, cell).drop("_lon", "_lat", "_in", "_qlon", "_qlat")


def _reply(reply: str | Column) -> Column:
    """The reply parsed once as a VARIANT; NULL for malformed JSON."""
    return F.try_parse_json(F.col(reply) if isinstance(reply, str) else reply)


def _status_ok(doc: Column) -> Column:
    """Status 1, written either as a number or as a string."""
    return F.try_variant_get(doc, "$.status", "string") == "1"


def _objects(doc: Column, path: str) -> Column:
    """Elements of the JSON array at ``path`` that are objects (others are skipped)."""
    items = F.coalesce(F.try_variant_get(doc, path, "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))


def business_areas(replies: DataFrame, cell: str = "cell", reply: str = "reply") -> DataFrame:
    """``(cell, areas)``: the business-area names of each cell's stored reply, in array order.

    A failed status, malformed JSON or a missing level gives an empty array.  Rows with equal
    cell are copies of one reply, so one is kept per cell.
    """
    doc = _reply(reply)
    objects = _objects(doc, "$.regeocode.addressComponent.businessAreas")
    names = F.array_compact(F.transform(objects, lambda e: F.try_variant_get(e, "$.name", "string")))
    areas = F.when(doc.isNotNull() & _status_ok(doc), names).otherwise(F.array().cast("array<string>"))
    # The names are taken out first, so that whole replies are never shuffled.
    return replies.select(F.col(cell).alias("cell"), areas.alias("areas")).dropDuplicates(["cell"])


def poi_values(replies: DataFrame, reply: str = "reply") -> DataFrame:
    """One row per object element of ``regeocode.pois`` of every successful reply (``poi``)."""
    doc = _reply(reply)
    return (replies.select(doc.alias("_doc"))
            .where(F.col("_doc").isNotNull() & _status_ok(F.col("_doc")))
            .select(F.explode(_objects(F.col("_doc"), "$.regeocode.pois")).alias("poi")))


def poi_business_area_counts(replies: DataFrame) -> DataFrame:
    """``(businessarea, cnt)`` over POIs whose business area is a non-empty string."""
    pois = poi_values(replies)
    is_text = F.schema_of_variant(F.try_variant_get("poi", "$.businessarea", "variant")) == "STRING"
    area = F.when(is_text, F.try_variant_get("poi", "$.businessarea", "string"))
    return (pois.select(area.alias("businessarea"))
            .where(F.col("businessarea").isNotNull() & (F.col("businessarea") != ""))
            .groupBy("businessarea").agg(F.count("*").alias("cnt")))


def poi_type_counts(replies: DataFrame) -> DataFrame:
    """``(poi_type, cnt)``: each non-empty ``;``-separated part of every POI type."""
    pois = poi_values(replies)
    types = F.split(F.coalesce(F.try_variant_get("poi", "$.type", "string"), F.lit("")), ";", -1)
    return (pois.select(F.explode(types).alias("poi_type"))
            .where(F.col("poi_type") != "")
            .groupBy("poi_type").agg(F.count("*").alias("cnt")))


def refresh_area_cache(cells: DataFrame, cache: DataFrame, areas: DataFrame) -> DataFrame:
    """New ``(geohash, areas)`` cache after filling the used cells whose entry is missing or empty.

    ``cells`` holds the cells the events use (``cell``), ``cache`` the current cache and
    ``areas`` the output of ``business_areas``.  A refreshed cell takes its names joined by
    commas ('' when there are none); cells without a stored reply and all other rows stay as they
    were.  Only distinct cells travel through the shuffle, never the events themselves.
    """
    used = cells.select(F.col("cell").alias("geohash")).where(F.col("geohash").isNotNull()).distinct()
    filled = cache.where(F.col("areas").isNotNull() & (F.col("areas") != "")).select("geohash")
    stale = used.join(filled, "geohash", "left_anti")
    fresh = (stale.join(areas.select(F.col("cell").alias("geohash"), "areas"), "geohash")
             .select("geohash", F.array_join("areas", ",").alias("areas")))
    kept = cache.select("geohash", "areas").join(fresh.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(fresh)
