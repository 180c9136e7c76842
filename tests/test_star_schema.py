"""Dimension keys and facts: unknown codes, repeated partners and repeated lines.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from partsflow.plans.star_schema import sales_star_schema


def test_no_line_is_lost_or_doubled(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    when = dt.datetime(2025, 3, 4)
    save("product", [(30, "Bolt", "A", "G", "S"), (20, "Nut", "A", "G", "N")], "codprod long, descrprod string, marca string, descrgrupoprod string, ativo string")
    save("partner", [(7, "Old name", "J", "SP", "S"), (7, "New name", "J", "SP", "S"), (5, "Other", "F", "RJ", "N")], "codparc long, nomeparc string, tippessoa string, uf string, ativo string")
    save("seller", [(3, "Ana", "V", None, "S")], "codvend long, apelido string, tipvend string, codger long, ativo string")
    save("doc_header", [(1, "V", 7, 3, when, when), (1, "V", 5, None, when, dt.datetime(2025, 3, 9)), (2, "V", 99, 99, when, when), (3, "C", 7, 3, when, when)],
         "nunota long, tipmov string, codparc long, codvend long, dtneg timestamp_ntz, dhalter timestamp_ntz")
    lines = [(1, 1, 30, 2, 10, 1), (1, 1, 30, 2, 10, 1), (1, 1, 30, 2, 12, None), (2, 1, 77, 1, 5, None), (3, 1, 30, 1, 8, None), (4, 1, 30, 1, 8, None)]
    save("doc_item", [(n, s, p, Decimal(q), Decimal(t), None if d is None else Decimal(d)) for n, s, p, q, t, d in lines],
         "nunota long, sequencia int, codprod long, qtdneg decimal(18,4), vlrtot decimal(18,2), vlrdesc decimal(18,2)")

    lake = f"{tmp_path}/lake"
    facts = sales_star_schema(spark, str(tmp_path), lake)
    got = sorted((r["nunota"], r["sk_product"], r["sk_partner"], r["sk_seller"], int(r["gross"]), int(r["net"])) for r in facts.collect())
    assert got == [(1, 2, 1, None, 10, 9), (1, 2, 1, None, 12, 12), (2, None, None, None, 5, 5)]
    partners = spark.read.parquet(f"{lake}/curated/dim_partner").select("sk_partner", "codparc").orderBy("sk_partner").collect()
    assert [tuple(r) for r in partners] == [(1, 5), (2, 7)]
    assert "_extracted_at" in spark.read.parquet(f"{lake}/curated/fact_sales").columns
