"""Payee entity resolution: fuzzy nickname matching and clustering of related registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import fold_name, null_if_empty, remove_white_space, trim
from paperkite.operators.columns import with_costly_columns
from paperkite.operators.components import connected_components
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.matching import match_within_one_edit
from paperkite.session import materialize

# Shorter names produce too many false positives at edit distance 1.
MIN_NAME_LENGTH = 3

LINKING_COLUMNS = ("red_id", "cloud_phone", "cloud_bank_number", "cloud_id_number")


def suggest_matches(
    posts: DataFrame, payees: DataFrame, max_suggestions: int = 3
) -> DataFrame:
    """Suggest payees within one edit of each unmatched nickname, ignoring case and character width."""
    payees = materialize(payees.select("registration_id", "nickname", "red_id"))
    registered = payees.select("nickname").distinct()
    unmatched = (
        posts.select("nickname").distinct().join(registered, "nickname", "left_anti")
    )
    normalized_names = materialize(_with_normalized_name(unmatched, "folded"))
    candidates = _with_normalized_name(payees, "payee_folded").withColumnRenamed(
        "nickname", "payee_nickname"
    )
    best_matches = match_within_one_edit(
        normalized_names,
        "folded",
        candidates,
        "payee_folded",
        "registration_id",
        max_suggestions,
    )
    return skew_aware_join(normalized_names, best_matches, "folded", "inner").select(
        "nickname", "choice", "registration_id", "payee_nickname", "red_id", "distance"
    )


def _with_normalized_name(df: DataFrame, output_column: str) -> DataFrame:
    normalized = with_costly_columns(
        df.dropna(subset="nickname"), {output_column: fold_name("nickname")}
    )
    return normalized.where(F.length(output_column) >= MIN_NAME_LENGTH)


def cluster_identities(registrations: DataFrame) -> DataFrame:
    """Cluster registrations linked transitively by a shared account, phone, card or identity number.

    Values without a digit, such as '无' ("none"), are ignored. Each registration is linked only
    to the lowest registration id with the same value, so the edge count grows linearly even for
    very common values.
    """
    values = F.array(*map(remove_white_space, LINKING_COLUMNS))
    identifiers = registrations.select(
        "registration_id", F.posexplode(values).alias("field", "value")
    )
    identifiers = identifiers.where(F.col("value").rlike("[0-9]"))
    shared_identifiers = (
        identifiers.groupBy("field", "value")
        .agg(
            F.min("registration_id").alias("first_holder"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    edges = skew_aware_join(
        identifiers, shared_identifiers, ["field", "value"], "inner"
    )
    components = connected_components(edges.select("registration_id", "first_holder"))
    members = registrations.join(
        components.toDF("registration_id", "component"), "registration_id", "left"
    ).select(
        "registration_id",
        F.coalesce("component", "registration_id").alias("component"),
        null_if_empty(trim("nickname")).alias("nickname"),
    )
    clusters = members.groupBy("component").agg(
        F.min("registration_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("nickname").alias("nicknames"),
    )
    return skew_aware_join(members.drop("nickname"), clusters, "component").drop(
        "component"
    )
