"""Buyer identity groups: business numbers, ERP customer codes and EDI sender ids that belong together.

Nodes are ``BIZ:<business number>``, ``APP:<applicant code>`` and
``SND:<sender id>``. Edges come from the buyer master (business number to
code), the sender map (code to sender id) and the advices whose L/C is
registered under a non-empty applicant code (business number to code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcdesk.operators.graph import connected_components


def identity_edges(
    advices: DataFrame, counterparties: DataFrame, sender_map: DataFrame, registered_lcs: DataFrame
) -> DataFrame:
    def biz(c):
        return F.concat(F.lit("BIZ:"), F.col(c))

    def app(c):
        return F.concat(F.lit("APP:"), F.col(c))

    e1 = counterparties.where(F.col("applicant_code").isNotNull()).select(
        biz("biz_no").alias("src"), app("applicant_code").alias("dst")
    )
    e2 = sender_map.select(app("applicant_code").alias("src"), F.concat(F.lit("SND:"), F.col("sender_id")).alias("dst"))
    reg = registered_lcs.where(F.col("applicant_code").isNotNull() & (F.col("applicant_code") != F.lit(""))).select(
        "lc_no", F.col("applicant_code").alias("reg_code")
    )
    e3 = advices.join(reg, "lc_no", "inner").select(biz("applicant_biz_no").alias("src"), app("reg_code").alias("dst"))
    return e1.unionByName(e2).unionByName(e3)


def buyer_identity_groups(
    advices: DataFrame, counterparties: DataFrame, sender_map: DataFrame, registered_lcs: DataFrame
) -> DataFrame:
    """One row per node on some edge: its group id (smallest node string) and group size."""
    return connected_components(identity_edges(advices, counterparties, sender_map, registered_lcs))
