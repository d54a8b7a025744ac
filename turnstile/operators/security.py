"""Row-level security: which territories a report user may see, and which facts.

User names match without regard to case or surrounding blanks.  A grant
counts only for a territory that exists.  Facts carry no territory, so
tickets reach territories through the customer-to-territory bridge.  The
filters are semi joins: a customer in two granted territories still gives
one ticket row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.operators.facts import distinct_rows


def normalized_user(upn: Column | str) -> Column:
    c = F.col(upn) if isinstance(upn, str) else upn
    return F.lower(F.trim(c))


def visible_territories(grants: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per normalized user and existing territory granted to them."""
    names = distinct_rows(territories.select("territory_id", "territory_name"))
    g = grants.filter(F.col("territory_id").isNotNull()).select(
        normalized_user("upn").alias("upn"), "territory_id"
    ).distinct()
    return g.join(names, "territory_id").select("upn", "territory_id", "territory_name")


def granted_territories(grants: DataFrame, territories: DataFrame, user: str) -> DataFrame:
    """Existing territories granted to ``user``; none for an unknown user."""
    mine = grants.filter(normalized_user("upn") == normalized_user(F.lit(user)))
    return visible_territories(mine, territories).select("territory_id")


def secure_facts(fact: DataFrame, bridge: DataFrame, grants: DataFrame, territories: DataFrame, user: str) -> DataFrame:
    """Fact rows whose customer lies in a territory granted to ``user``.

    The visible customer set is built from the bridge first; adaptive
    execution broadcasts it when it is small and otherwise splits a hot
    customer's partition of the fact (skew join) for the semi join.
    """
    allowed = granted_territories(grants, territories, user)
    customers = bridge.join(allowed, "territory_id", "left_semi").select("customer_id")
    return fact.join(customers, "customer_id", "left_semi")
