"""Gateway envelopes: successful ones become typed rows, failed ones are counted.  All envelopes are made up for the test."""

import json
from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from partsflow.sources.gateway import load_envelopes


def test_failed_envelopes_are_counted_and_skipped(spark, tmp_path):
    def envelope(status, names, *rows):
        return json.dumps({"status": status, "responseBody": {"fieldsMetadata": [{"name": n} for n in names], "rows": rows}})

    lines = [envelope("1", ["id", "value", "kind"], ["1", "2.50", "V"], ["x", None, ""]), envelope("1", ["kind", "id"], ["C", "7"]),
             envelope("0", ["id"], ["9"]), json.dumps({"status": None})]
    (tmp_path / "part.json").write_text("\n".join(lines))
    schema = StructType([StructField("id", LongType()), StructField("kind", StringType()), StructField("value", DecimalType(18, 2))])
    rows, counts = load_envelopes(spark, str(tmp_path), schema)
    assert counts == {"envelopes": 4, "failed": 2}
    assert {tuple(r) for r in rows.collect()} == {(1, "V", Decimal("2.50")), (None, "", None), (7, "C", None)}
