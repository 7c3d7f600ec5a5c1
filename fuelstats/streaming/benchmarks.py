"""Streaming jobs that maintain benchmark tables from the feed of rating messages."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from fuelstats.analysis.model_years import compute_model_year_medians
from fuelstats.analysis.pairing import Years, pair_models
from fuelstats.functions import economy
from fuelstats.functions.numeric import round_off_noise, round_half_up
from fuelstats.operators import cleaning
from fuelstats.operators.distribution import Distribution, median
from fuelstats.operators.groups import GroupedRows
from fuelstats.operators.ordering import TieMethod, with_rank
from fuelstats.operators.tally import WEIGHT, count_by
from fuelstats.schema import FUEL_INTENSITY, MODEL, MODEL_YEAR
from fuelstats.sources import versioned
from fuelstats.streaming.feed import deduplicate_messages
from fuelstats.streaming.job import StreamJob
from fuelstats.workspace import checkpoint


class ClassBenchmark(StreamJob):
    """Compute mean MPG, mean fuel intensity and dense rank per class, overwriting every batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.benchmark = self.table(
            "class_benchmark",
            "class string, observations bigint, avg_combined_mpg double, "
            "avg_gal_per_100mi double, efficiency_rank bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            cleaning.clean(deduplicate_messages(stream))
            .groupBy("class")
            .agg(
                count("*").alias("observations"),
                avg("combined_mpg").alias("mpg"),
                round_half_up(avg("combined_mpg")).alias("avg_combined_mpg"),
                round_half_up(avg(FUEL_INTENSITY)).alias("avg_gal_per_100mi"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = with_rank(
            GroupedRows.of(batch_df),
            "efficiency_rank",
            -round_off_noise("mpg"),
            TieMethod.DENSE,
        )
        self.benchmark.replace(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return self.benchmark.read()


class _MedianJob(StreamJob):
    """Base class for jobs that maintain exact medians, which running aggregates cannot provide.

    It stores a count per model-year and distinct rating, so a model with many ratings takes many
    small rows instead of one large state value. Each batch appends its counts, clustered by model.
    Only the groups affected by the batch are read back, shuffled and recomputed.
    """

    group: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table(
            "rating_counts",
            "manufacturer string, model string, year int, cty double, hwy double, "
            f"{WEIGHT} bigint, first_received_at timestamp_ltz",
            clustered_by=MODEL,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return cleaning.clean(deduplicate_messages(stream)).dropna(subset=MODEL)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def count_ratings(df: DataFrame, timestamp_col: str) -> DataFrame:
            first_received = F.min(timestamp_col).alias("first_received_at")
            return count_by(df, [*MODEL_YEAR, "cty", "hwy"], first_received)

        self.counts.append(count_ratings(batch_df, "received_at"), batch_id)
        new_counts = self.counts.changes(batch_id - 1, batch_id)
        if batch_id and batch_id % versioned.SNAPSHOT_EVERY == 0:
            all_counts = self.counts.read(batch_id - 1).union(new_counts)
            self.counts.replace(
                count_ratings(all_counts, "first_received_at"), batch_id
            )
        affected_keys = new_counts.select(*self.group).distinct()
        rating_counts = self.counts.read(
            batch_id, only=checkpoint(affected_keys)
        ).withColumns(
            {
                "combined_mpg": economy.combined_mpg(),
                FUEL_INTENSITY: economy.fuel_intensity(),
            }
        )
        self.update(rating_counts, batch_id)

    @abstractmethod
    def update(self, rating_counts: DataFrame, batch_id: int) -> None:
        """Write the results for the affected groups from their cumulative rating counts."""


class ModelYearMedians(_MedianJob):
    """Maintain the table of model-year medians over all valid messages."""

    group = MODEL_YEAR

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.medians = self.table(
            "model_year_medians",
            "manufacturer string, model string, year int, configurations bigint, "
            "median_city_mpg double, median_highway_mpg double, median_combined_mpg double, "
            "median_fuel_intensity double",
            keys=MODEL_YEAR,
        )

    def update(self, rating_counts: DataFrame, batch_id: int) -> None:
        self.medians.upsert(compute_model_year_medians(rating_counts), batch_id)

    def result(self) -> DataFrame:
        return self.medians.read()


class PairedChange(_MedianJob):
    """Maintain each model's MPG change between two years once both have arrived (``paired_at``)."""

    group = MODEL

    def __init__(self, spark: SparkSession, folder: str, years: Years):
        super().__init__(spark, folder)
        self.years = years
        self.pairs = self.table(
            "paired_models",
            "manufacturer string, model string, older_mpg double, newer_mpg double, "
            "change_mpg double, paired_at timestamp_ltz",
            keys=MODEL,
        )

    def update(self, rating_counts: DataFrame, batch_id: int) -> None:
        first_received = F.min("first_received_at").alias("first_received_at")
        model_years = Distribution.of(
            self.years.restrict(rating_counts),
            MODEL_YEAR,
            ["combined_mpg"],
            first_received,
        ).summarize(
            median_combined_mpg=median("combined_mpg"), first_received_at=first_received
        )
        paired_at = F.max("first_received_at").alias("paired_at")
        self.pairs.upsert(
            pair_models(model_years, self.years, extras=[paired_at]), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read()
