"""Party lookup table mapping each code (`sigla`) to a name (`partido`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyworks.operators.lookup import LookupTable

# Placeholder name for a party code until its real name is provided.
PENDING_NAME = "PENDENTE"


def party_names(parties: DataFrame) -> DataFrame:
    """Return the maximum name per code, skipping rows with a null name. `names` > 1 indicates a conflict."""
    named_parties = parties.filter(col("partido").isNotNull())
    return named_parties.groupBy("sigla").agg(
        F.max("partido").alias("partido"), count_distinct("partido").alias("names")
    )


def build_party_lookup(parties: DataFrame) -> LookupTable:
    """Build a code-to-name lookup from a snapshot of the party table."""
    return LookupTable(party_names(parties).drop("names"), ["sigla"])
