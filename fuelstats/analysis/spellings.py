"""Find models that are recorded under several spellings. Nothing is renamed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collate,
    count,
    lit,
    lower,
    reflect,
    replace,
    struct,
)

from fuelstats.analysis.pairing import Years
from fuelstats.operators.joins import join_lookup
from fuelstats.schema import MODEL
from fuelstats.workspace import checkpoint


def audit_spellings(vehicles: DataFrame, years: Years) -> DataFrame:
    """List spelling variants that share a normalized name, with each group's most frequent spelling.

    ``loses_pairing`` is true when the group is rated in both years but the variant is not.
    """
    year_flags = (
        bool_or(col("year") == year).alias(year_label)
        for year_label, year in years._asdict().items()
    )
    spellings = checkpoint(
        vehicles.dropna(subset=MODEL)
        .groupBy(*MODEL)
        .agg(count("*").alias("configurations"), *year_flags)
        .withColumn("folded", array(*map(_normalize_name, MODEL)))
    )
    groups = spellings.groupBy("folded").agg(
        count("*").alias("spellings"),
        F.min(struct(-col("configurations"), *MODEL)).alias("usual"),
        (bool_or("older") & bool_or("newer")).alias("could_pair"),
    )
    return join_lookup(
        spellings, groups.filter("spellings > 1"), ["folded"], "spellings"
    ).select(
        *MODEL,
        "configurations",
        "spellings",
        *(col("usual")[name].alias(f"usual_{name}") for name in MODEL),
        (col("could_pair") & ~(col("older") & col("newer"))).alias("loses_pairing"),
    )


def _normalize_name(name: str) -> Column:
    """Remove zero-width spaces, lowercase independently of locale, and normalize to Unicode NFC.

    Spark has no Unicode normalization function, so this calls its bundled ICU library via reflection.
    """
    stripped = replace(name, lit("\N{ZERO WIDTH SPACE}"))
    lowercased = collate(lower(collate(stripped, "UNICODE")), "UTF8_BINARY")
    return reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), lowercased, lit(False)
    )
