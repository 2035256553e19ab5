"""Jobs that compare editions of the games: athletes' build, host regions, and corrected results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.functions.expressions import count_where, is_medal, same_text
from podiumcart.plans.games import COLOUR_COLUMNS
from podiumcart.plans.incremental import corrected_entries, read_entries
from podiumcart.session import run_folder
from podiumcart.sources import schemas
from podiumcart.sources.tables import Tables


def measured(text: str) -> Column:
    """The number that a text of digits, with or without decimals, stands for; null for other text."""
    return F.when(F.col(text).rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col(text)).cast("double")


def athlete_build_by_sport(ae: DataFrame) -> DataFrame:
    """Athletes and their median height and weight per edition, sport and sex.

    An athlete counts once for each height or weight given in the group, so further entries and
    repeated rows change nothing. Unknown values are left out; a median of none is null.
    """
    group = ["games", "sport", "sex"]
    values = F.array(F.struct(F.lit(True).alias("tall"), measured("height").alias("value")),
                     F.struct(F.lit(False).alias("tall"), measured("weight").alias("value")))
    known = ae.select(*group, "id", F.inline(values)).distinct()
    return known.groupBy(*group).agg(
        F.count_distinct("id").alias("athletes"),
        F.median(F.when(F.col("tall"), F.col("value"))).alias("median_height"),
        F.median(F.when(~F.col("tall"), F.col("value"))).alias("median_weight"))


def host_city_advantage(ae: DataFrame, host_cities: DataFrame, nr: DataFrame) -> DataFrame:
    """A host region's medals at its edition, and its average at the other editions it took part in.

    An edition held in cities of two regions has two hosts; one without a known host has no row.
    Medals count per entry row. All joins after the first aggregation see a row per edition and region.
    """
    hosts = (ae.select("games", "city").distinct().join(host_cities.where(F.col("region").isNotNull()), "city")
               .select("games", F.col("region").alias("nation")).distinct())
    medals = (ae.select("games", "noc", "medal").join(nr.select("noc", F.col("region").alias("nation")), "noc")
                .groupBy("games", "nation").agg(count_where(is_medal("medal")).alias("medals")))
    totals = medals.groupBy("nation").agg(F.sum("medals").alias("all_medals"), F.count(F.lit(1)).alias("all_games"))
    own = F.coalesce("medals", F.lit(0))
    others = F.coalesce("all_games", F.lit(0)) - F.col("medals").isNotNull().cast("int")
    return (hosts.join(medals, ["games", "nation"], "left").join(totals, "nation", "left")
                 .select("games", "nation", own.cast("bigint").alias("host_medals"), others.cast("bigint").alias("other_games"),
                         F.when(others > 0, (F.col("all_medals") - own).cast("double") / others).alias("avg_other_medals")))


def medal_table_restated(before: DataFrame, after: DataFrame, nr: DataFrame) -> DataFrame:
    """Medals per region in the entries ``after`` a correction, and their change from ``before``."""
    entries = (before.select("noc", "medal", F.lit(0).alias("now"), F.lit(-1).alias("change"))
               .unionByName(after.select("noc", "medal", F.lit(1).alias("now"), F.lit(1).alias("change"))))
    paired = entries.join(nr.select("noc", F.col("region").alias("nation")), "noc")

    def total(weight: str, colour: str) -> Column:
        return F.sum(F.when(same_text("medal", colour), F.col(weight)).otherwise(0))

    return paired.groupBy("nation").agg(
        *[total("now", colour).alias(name) for name, colour in COLOUR_COLUMNS.items()],
        *[total("change", colour).alias(f"{colour}_change") for colour in COLOUR_COLUMNS.values()])


def medal_totals_all_levels(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Medal rows and distinct medallists for every subset of edition, sport and region.

    ``level`` names the columns of the subset, so that a null region is told apart from a total. Medals are counted per
    athlete, edition, sport and region before all levels are totalled in one pass.
    """
    columns = ["games", "sport", "nation"]
    medals = (ae.where(is_medal()).select("noc", "games", "sport", "id").join(nr.select("noc", F.col("region").alias("nation")), "noc")
                .groupBy(*columns, "id").agg(F.count("*").alias("n")))
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    level = F.coalesce(F.nullif(F.concat_ws(",", *names), F.lit("")), F.lit("all"))
    totals = medals.cube(*columns).agg(level.alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("medals"),
                                       F.count_distinct("id").alias("medalists"))
    return totals.select("level", *columns, "medals", "medalists")


def fit_strengths(wins: np.ndarray) -> np.ndarray:
    """Strengths that explain how often each side beat each other one; ``wins[a, b]`` counts a's wins over b.

    Every side's wins equal the sum of its chances, its strength divided by both sides', over all meetings. The
    logarithms of the strengths are found by Newton's method, with steps halved until they improve the fit.
    """
    meetings, won = wins + wins.T, wins.sum(axis=1)
    level = np.zeros(len(wins))

    def fit(x: np.ndarray) -> float:
        return float(won @ x - (np.triu(meetings, 1) * np.logaddexp(x[:, None], x[None, :])).sum())

    for _ in range(200):
        chance = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        missing = won - (meetings * chance).sum(axis=1)
        spread = meetings * chance * (1 - chance)
        # Only differences of levels matter: the added constant keeps their mean in place.
        step = np.linalg.solve(np.diag(spread.sum(axis=1)) - spread + 1 / len(wins), missing)
        size, now = 1.0, fit(level)
        while size > 1e-9 and fit(level + size * step) < now - 1e-9 * abs(now):
            size /= 2
        level = level + size * step
        if np.abs(step).max() < 1e-12:
            break
    return np.exp(level)


def rate_regions(results: pa.Table) -> pa.Table:
    """Wins, losses and strength of every region. One imaginary opponent beats each region once and loses once."""
    names = sorted(set(results["winner"].to_pylist()) | set(results["loser"].to_pylist()))
    number = {name: i for i, name in enumerate(names)}
    wins = np.zeros((len(names) + 1, len(names) + 1))
    for winner, loser, n in zip(*(results[c].to_pylist() for c in ("winner", "loser", "n"))):
        if winner != loser:  # such a row only says that the region took part
            wins[number[winner], number[loser]] += n
    real = wins[:-1, :-1]
    won, lost = real.sum(axis=1), real.sum(axis=0)
    wins[-1, :-1] = wins[:-1, -1] = 1
    strength = fit_strengths(wins)[:-1]
    return pa.table({"nation": names, "wins": won.astype(np.int64), "losses": lost.astype(np.int64),
                     "strength": strength / np.exp(np.log(strength).mean())})


def region_strength(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Rates regions by whom they beat: in an event, more gold wins, then more silver, then more bronze.

    Spark counts how often each region beat each other one. That table has at most a row per two regions, whatever
    the number of entries, so one task fits the strengths.
    """
    entries = ae.select("games", "event", "noc", "medal").join(nr.where("region is not null").select("noc", "region"), "noc")
    counts = entries.groupBy("games", "event", "region").agg(
        F.struct(*(count_where(same_text("medal", colour)).alias(colour) for colour in ("gold", "silver", "bronze"))).alias("medals"))
    a, b = (counts.select("games", "event", F.col("region").alias(name), F.col("medals").alias(f"{name}_medals")) for name in ("winner", "loser"))
    beaten = a.join(b, ["games", "event"]).where("winner_medals > loser_medals").groupBy("winner", "loser").agg(F.count("*").alias("n"))
    present = entries.select(F.col("region").alias("winner"), F.col("region").alias("loser"), F.lit(0).cast("bigint").alias("n")).distinct()
    return beaten.unionByName(present).groupBy().applyInArrow(rate_regions, "nation string, wins long, losses long, strength double")


def medal_totals_all_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_totals_all_levels(t.athlete_events, t.noc_regions)


def region_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return region_strength(t.athlete_events, t.noc_regions)


def athlete_build_by_sport_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return athlete_build_by_sport(Tables(spark, data_dir).athlete_events)


def host_city_advantage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return host_city_advantage(t.athlete_events, t.host_cities, t.noc_regions)


def medal_table_restated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corrected entries to a new table, leaving the delivered ones, and compares both.

    The table is written once and not partitioned by edition, for which every task would have to sort its entries.
    """
    t = Tables(spark, data_dir)
    table_dir = run_folder(spark, "medal_table_restated") + "/entries"
    second = spark.read.schema(schemas.ATHLETE_EVENTS).parquet(f"{data_dir}/athlete_events_redelivery.parquet")
    corrected_entries(t.athlete_events, second).write.parquet(table_dir)
    return medal_table_restated(t.athlete_events, read_entries(spark, table_dir), t.noc_regions)
