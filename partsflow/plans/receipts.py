"""Signed delivery slips with their document, partner, carrier and the state of its receipt in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.functions.scalar import clean_text
from partsflow.operators.versions import latest_version
from partsflow.plans.common import CURRENT_DOCUMENTS_CTE, load_current_documents
from partsflow.plans.purchasing import label_column
from partsflow.sources.tables import read_table

# State of a warehouse receipt -> label, as the ERP shows it.
RECEIPT_LABELS = {
    0: "Pendente", 1: "Aguardando", 2: "Em Recebimento", 3: "Em Conferencia",
    4: "Conferido", 5: "Em Armazenagem", 6: "Armazenado",
}
NO_RECEIPT = "Sem WMS"


def delivery_receipt_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per slip, and the number of slips of the same company with the same receiving label.

    Each looked-up table is first reduced to one row per key, so slips keep their number.  The newest partner row gives the
    name, the newest warehouse receipt the label; slips without a document or receipt are labelled ``Sem WMS``.
    """
    partners = latest_version(read_table(spark, root, "partner").select("codparc", clean_text(F.col("nomeparc")).alias("name")), ["codparc"], [F.col("name").desc()])
    docs = load_current_documents(spark, root).select("nunota", "codvend", "vlrnota")
    received = read_table(spark, root, "receiving").groupBy("nunota").agg(F.max_by("situacao", "nurecebimento").alias("situacao"))
    slips = read_table(spark, root, "delivery_receipt").select(
        "seqreccanh", "numnota", "dtreceb", "codemp", "codusu", "nomeusu", "nunota", "codparc", "codparctransp", clean_text(F.col("obs")).alias("obs"))
    rows = (slips.join(docs, "nunota", "left").join(received, "nunota", "left")
            .join(partners.withColumnRenamed("name", "partner"), "codparc", "left")
            .join(partners.select(F.col("codparc").alias("codparctransp"), F.col("name").alias("carrier")), "codparctransp", "left")
            .join(read_table(spark, root, "company").select("codemp", F.col("nomefantasia").alias("company")), "codemp", "left")
            .withColumn("label", label_column(F.col("situacao"), RECEIPT_LABELS, NO_RECEIPT)))
    counts = rows.groupBy("codemp", "label").agg(F.count(F.lit(1)).alias("company_slips"))
    return rows.join(counts, ["codemp", "label"]).select(
        "seqreccanh", "numnota", "nunota", "dtreceb", "codemp", "company", "codparc", "partner", "codparctransp", "carrier", "codvend", "vlrnota",
        "codusu", "nomeusu", "obs", "label", "company_slips")


DELIVERY_RECEIPT_STATUS_SQL = "WITH " + CURRENT_DOCUMENTS_CTE + r""",
p AS (SELECT codparc, max(CASE WHEN t IN ('None', 'nan', 'NaN', 'null') THEN '' ELSE t END) AS name
      FROM (SELECT codparc, regexp_replace(nomeparc, '^\s+|\s+$', '', 'g') AS t FROM partner) GROUP BY 1),
r AS (SELECT nunota, arg_max(situacao, nurecebimento) AS situacao FROM receiving GROUP BY 1),
s AS (SELECT d.*, CASE r.situacao WHEN 0 THEN 'Pendente' WHEN 1 THEN 'Aguardando' WHEN 2 THEN 'Em Recebimento' WHEN 3 THEN 'Em Conferencia'
        WHEN 4 THEN 'Conferido' WHEN 5 THEN 'Em Armazenagem' WHEN 6 THEN 'Armazenado' ELSE 'Sem WMS' END AS label,
        regexp_replace(d.obs, '^\s+|\s+$', '', 'g') AS o
      FROM delivery_receipt d LEFT JOIN r USING (nunota))
SELECT seqreccanh, s.numnota, s.nunota, dtreceb, s.codemp, c.nomefantasia AS company, s.codparc, p.name AS partner, s.codparctransp, t.name AS carrier,
       h.codvend, h.vlrnota, codusu, nomeusu, CASE WHEN o IS NULL OR o IN ('None', 'nan', 'NaN', 'null') THEN '' ELSE o END AS obs, label,
       count(*) OVER (PARTITION BY s.codemp, label) AS company_slips
FROM s LEFT JOIN cur h ON h.nunota = s.nunota LEFT JOIN company c ON c.codemp = s.codemp
LEFT JOIN p ON p.codparc = s.codparc LEFT JOIN p t ON t.codparc = s.codparctransp"""
