"""Saved vehicle-state documents: one JSON object per VIN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import STATE_DOC

STATE_COLUMNS = ("vin", "latitude", "longitude", "time", "sequence", "status", "note", "obd_codes")


def import_state_docs(snapshot: DataFrame) -> DataFrame:
    """Typed state columns from the JSON documents.

    Fields left out or null give null, unknown fields are ignored and a
    document that is not a JSON object gives nulls.  The VIN is the table's.
    """
    # Within brackets, text after the object makes the document invalid.
    docs = F.from_json(F.concat(F.lit("["), F.col("doc"), F.lit("]")), T.ArrayType(STATE_DOC))
    doc = F.when(F.size(docs) == 1, F.get(docs, 0))
    return snapshot.select("vin", doc.alias("_d")).select("vin", *[F.col(f"_d.{c}").alias(c) for c in STATE_COLUMNS[1:]])
