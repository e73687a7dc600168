"""Keyed document tables: put, multi-get, patch (upsert) and delete as bulk joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def put_documents(base: DataFrame, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Insert or fully replace documents; report ``version`` and ``created``.

    ``base`` carries a ``version`` column.  A replaced document gets ``version + 1`` and
    ``created = false``, a new one version 1 and ``created = true``; untouched documents keep
    their version and a NULL ``created``.  One full outer join on the key.
    """
    fields = [c for c in docs.columns if c != key]
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in fields], F.col("version").alias("_b_version"))
    d = docs.select(key, *[F.col(c).alias(f"_d_{c}") for c in fields], F.lit(True).alias("_put"))
    joined = b.join(d, key, "full_outer")
    put = F.col("_put").isNotNull()
    existed = F.col("_b_version").isNotNull()
    out = [F.col(key)]
    out += [F.when(put, F.col(f"_d_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in fields]
    out.append(F.when(put & existed, F.col("_b_version") + 1).when(put, F.lit(1))
               .otherwise(F.col("_b_version")).cast("int").alias("version"))
    out.append(F.when(put, ~existed).alias("created"))
    return joined.select(*out)


def get_documents(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents whose key occurs in ``ids`` (each document once): a left semi join."""
    return docs.join(ids.select(key), key, "left_semi")


def delete_documents(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents whose key does not occur in ``ids``: a left anti join."""
    return docs.join(ids.select(key), key, "left_anti")


def patch_documents(base: DataFrame, patches: DataFrame, inserts: DataFrame | None = None,
                    key: str = "doc_id") -> DataFrame:
    """Overwrite the fields a patch supplies and keep the others; ids absent from ``base`` take
    their separate ``inserts`` document instead of the patch (no insert: nothing is added).

    ``patches`` holds the key plus the patched columns; one patch per key.
    """
    patched = [c for c in patches.columns if c != key]
    p = patches.select(key, *[F.col(c).alias(f"_p_{c}") for c in patched], F.lit(True).alias("_has"))
    joined = base.join(p, key, "left")
    cols = [F.when(F.col("_has").isNotNull(), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c)
            if c in patched else F.col(c) for c in base.columns]
    updated = joined.select(*cols)
    if inserts is None:
        return updated
    missing = patches.select(key).join(base.select(key), key, "left_anti")
    fresh = inserts.join(missing, key, "left_semi").select(*base.columns)
    return updated.unionByName(fresh)
