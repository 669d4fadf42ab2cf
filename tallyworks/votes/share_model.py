"""Model party vote shares by gender and age.

The model is a kernel smoother: a group's shares are a weighted average over similar voters, with weights
that decay with age difference. A single aggregation reduces the voters to counts per gender, age and party,
so all later steps run on a small number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, lit, log, sequence, when

GENDERS = ["F", "M"]
YOUNGEST, OLDEST = 16, 100
GROUP_COLUMNS = ["genero", "idade"]

AGE_BANDWIDTH = 8.0
OTHER_GENDER_WEIGHT = 0.1
# Pseudo-count added to each group in proportion to the overall vote shares, so that no share is ever 0.
PRIOR_VOTERS = 50.0


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 20% holdout set for model evaluation."""
    return col("cpf").endswith("0") | col("cpf").endswith("1")


def _counts(voters: DataFrame) -> DataFrame:
    valid_voters = voters.filter(
        col("genero").isin(GENDERS) & col("idade").between(YOUNGEST, OLDEST)
    )
    return (
        valid_voters.filter(col("partido").isNotNull())
        .groupBy(*GROUP_COLUMNS, "partido")
        .agg(count("*").alias("voters"))
    )


def fit_shares(voters: DataFrame) -> DataFrame:
    """Estimate the `probability` of each party in `voters` for every gender and age."""
    counts = _counts(voters)
    observed = counts.withColumnsRenamed(
        {"genero": "seen_genero", "idade": "seen_idade"}
    )
    exploded = observed.withColumn("genero", explode(lit(GENDERS))).withColumn(
        "idade", explode(sequence(lit(YOUNGEST), lit(OLDEST)))
    )
    distance = (col("idade") - col("seen_idade")) / AGE_BANDWIDTH
    gender_weight = when(col("genero") == col("seen_genero"), 1.0).otherwise(
        OTHER_GENDER_WEIGHT
    )
    weight = (
        exp(-distance * distance / 2) * gender_weight
        + PRIOR_VOTERS / counts.agg(F.sum("voters")).scalar()
    )
    weighted_counts = exploded.groupBy(*GROUP_COLUMNS, "partido").agg(
        F.sum(col("voters") * weight).alias("support")
    )
    probability = col("support") / F.sum("support").over(
        Window.partitionBy(*GROUP_COLUMNS)
    )
    return weighted_counts.select(
        *GROUP_COLUMNS, "partido", probability.alias("probability")
    )


def log_loss(shares: DataFrame, voters: DataFrame) -> DataFrame:
    """Return one row with the number of `voters` the model can score and their mean `loss`, -ln(probability)."""
    scored = _counts(voters).join(shares, [*GROUP_COLUMNS, "partido"])
    total_loss = F.sum(-log("probability") * col("voters"))
    return scored.agg(
        F.sum("voters").alias("voters"), (total_loss / F.sum("voters")).alias("loss")
    )
