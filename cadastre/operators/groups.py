"""Groups of companies that are connected through each other's partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.functions.cleaning import digits_only
from cadastre.session import work_dir


def company_links(socios: DataFrame) -> DataFrame:
    """Distinct (owner, company) pairs of roots: a partner whose id has 14 digits is a company."""
    partner = digits_only("cnpj_cpf_socio")
    return (
        socios.where((F.length(partner) == 14) & F.col("cnpj_basico").isNotNull())
        .select(F.left(partner, F.lit(8)).alias("owner"), F.col("cnpj_basico").alias("company"))
        .where("owner != company")
        .distinct()
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """`node` and `smallest`, the least node of its group, for every node of text links.

    In each round every node points to the smallest neighbour of its neighbour, and
    passes its own smallest on to the others, so chains shrink by half or more. A node
    with very many links is reduced within each task, and a join on it can be split.
    """
    work_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()

    def least(df: DataFrame, name: str) -> DataFrame:
        # A key of its own, so that the join shuffles both sides and can split a hub.
        return df.groupBy("node").agg(F.min("to").alias("low")).select(F.concat("node", F.lit("")).alias(name), "low")

    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        jumped = edges.join(least(edges, "to"), "to", "left").select("node", F.coalesce("low", "to").alias("to"))
        low = jumped.join(least(jumped, "node"), "node")
        edges = (
            low.select("node", F.col("low").alias("to"))
            .union(low.where("to != low").select("to", "low"))
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("smallest")).distinct()
    return edges.select("node", F.col("to").alias("smallest")).union(roots)


def corporate_groups(socios: DataFrame) -> DataFrame:
    """One row per linked company: its group's smallest root and size, and the numbers of
    companies that own a part of it (`owners`) and that it owns a part of (`holdings`)."""
    links = company_links(socios)
    groups = smallest_connected(links)
    sizes = groups.groupBy("smallest").agg(F.count(F.lit(1)).alias("group_size"))
    sides = F.array(
        F.struct(F.col("company").alias("node"), F.lit(1).alias("owner_of"), F.lit(0).alias("holding_of")),
        F.struct(F.col("owner").alias("node"), F.lit(0).alias("owner_of"), F.lit(1).alias("holding_of")),
    )
    degrees = links.select(F.inline(sides)).groupBy("node").agg(
        F.sum("owner_of").alias("owners"), F.sum("holding_of").alias("holdings")
    )
    return groups.join(sizes, "smallest").join(degrees, "node").select(
        F.col("node").alias("cnpj_basico"), F.col("smallest").alias("group_id"), "group_size", "owners", "holdings"
    )
