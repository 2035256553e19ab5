"""Games analyses: participation, sports, medal tables and leaders over the athlete entries.

Each analysis is a pure function of the ``athlete_events`` (``ae``) and ``noc_regions`` (``nr``)
DataFrames with its usual parameter values as default arguments, followed by a job function of
``(spark, data_dir)`` that reads the tables and applies it. Text parameters match ignoring
case; join, group and sort keys compare exactly.

Medal rows are rows whose medal is Gold, Silver or Bronze ignoring case. Medals count per
entry row, so a team medal counts once per member and a repeated row counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.functions.expressions import (
    MEDAL_COLOURS, is_medal, label, medal_prefilter, ratio_text, row_count, same_text,
)
from podiumcart.operators.aggregates import present_in_all, tally
from podiumcart.operators.sketches import approx_distinct_by
from podiumcart.sources.tables import Tables

COLOUR_COLUMNS = {"gold_medals": "gold", "silver_medals": "silver", "bronze_medals": "bronze"}


def _medal_rows(ae: DataFrame) -> DataFrame:
    return ae.where(medal_prefilter("medal") & is_medal("medal"))


def _colour_measures(medal: str = "medal") -> dict[str, Column]:
    return {name: same_text(medal, colour) for name, colour in COLOUR_COLUMNS.items()}


# 1
def games_count(ae: DataFrame) -> DataFrame:
    """Number of distinct editions (exact ``games`` values)."""
    return ae.agg(F.count_distinct("games").cast("bigint").alias("total_games"))


# 2
def games_list(ae: DataFrame) -> DataFrame:
    """Distinct (year, city, season) triples by year; a two-city edition gives two rows."""
    return ae.select("year", "city", "season").distinct().orderBy("year")


# 3
def nations_per_games(ae: DataFrame) -> DataFrame:
    """Distinct committee codes per edition, by edition."""
    return (ae.groupBy("games").agg(F.count_distinct("noc").cast("bigint").alias("total_nations"))
              .orderBy("games"))


# 4
def participation_extremes(ae: DataFrame) -> DataFrame:
    """Years with the most and with the fewest distinct codes, most first.

    The window runs over one row per year, a set bounded by the calendar, so its single
    partition stays tiny however many entries there are.
    """
    per_year = ae.groupBy("year").agg(F.count_distinct("noc").cast("bigint").alias("total_countries"))
    everything = Window.partitionBy()
    return (per_year
            .withColumn("__hi", F.max("total_countries").over(everything))
            .withColumn("__lo", F.min("total_countries").over(everything))
            .where((F.col("total_countries") == F.col("__hi")) | (F.col("total_countries") == F.col("__lo")))
            .select("year", "total_countries")
            .orderBy(F.col("total_countries").desc()))


# 5
def nations_in_all_games(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Regions present at every edition; codes of one region pool their editions."""
    joined = ae.select("noc", "games").join(nr.select("noc", "region"), "noc", "inner")
    found = present_in_all(joined, "region", "games", universe=ae, count_name="total_games")
    return (found.select(F.col("total_games").cast("bigint"), F.col("region").alias("nations"))
                 .orderBy(F.col("nations").asc_nulls_first()))


# 6
def sports_in_all_games(ae: DataFrame, season: str = "summer") -> DataFrame:
    """Sports played at every edition whose label contains ``season`` (ignoring case)."""
    kept = ae.where(F.lower(F.col("games")).contains(season.lower())).select("sport", "games")
    found = present_in_all(kept, "sport", "games", count_name="total_summer_games")
    return found.select("sport", F.col("total_summer_games").cast("bigint")).orderBy("sport")


# 7
def sports_played_once(ae: DataFrame) -> DataFrame:
    """Sports seen at exactly one edition, with that edition, by sport."""
    pairs = ae.where(F.col("sport").isNotNull()).select("sport", "games").distinct()
    per_sport = pairs.groupBy("sport").agg(F.count(F.lit(1)).alias("__n"), F.min("games").alias("games"))
    return (per_sport.where(F.col("__n") == 1)
                     .select("games", "sport", F.lit(1).cast("bigint").alias("no_of_games"))
                     .orderBy("sport"))


# 8
def sports_per_games(ae: DataFrame) -> DataFrame:
    """Distinct sports per edition, most first."""
    return (ae.groupBy("games").agg(F.count_distinct("sport").cast("bigint").alias("total_sports"))
              .orderBy(F.col("total_sports").desc()))


# 10
def sex_ratio(ae: DataFrame) -> DataFrame:
    """'1:x.xx', males per female over distinct (name, sex) pairs.

    Fails with a division error when there are no females, and with an overflow when the
    ratio reaches 1000.
    """
    pairs = ae.select("name", "sex").distinct()
    counts = pairs.agg(tally_expr("M").alias("m"), tally_expr("F").alias("f"))
    return counts.select(ratio_text("m", "f").alias("ratio"))


def tally_expr(sex: str) -> Column:
    return F.count_if(same_text("sex", sex)).cast("bigint")


def _named_medal_totals(rows: DataFrame, nr: DataFrame, keys: list[str], total: str) -> DataFrame:
    joined = rows.select("name", "noc").join(nr.select("noc", "region"), "noc", "left")
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias(total))


def _weighted(weight: str | None) -> list[str]:
    return [weight] if weight else []


def _medal_counts(ae: DataFrame, nr: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    joined = ae.select(*[c for c in keys if c != "region"], "noc", "medal", *_weighted(weight)).join(
        nr.select("noc", "region"), "noc", "inner")
    return tally(joined, keys, _colour_measures(), weight).withColumnRenamed("region", "nation")


def _by_colour() -> list[Column]:
    return [F.col("gold_medals").desc(), F.col("silver_medals").desc(), F.col("bronze_medals").desc()]


# 14
def medal_table(ae: DataFrame, nr: DataFrame, weight: str | None = None) -> DataFrame:
    """Gold, silver and bronze rows per region, zeros included, best first.

    ``weight`` names a row-count column when ``ae`` is a rollup (``entry_rollup``).
    """
    return _medal_counts(ae, nr, ["region"], weight).orderBy(*_by_colour())


# 15
def medal_table_by_games(ae: DataFrame, nr: DataFrame, weight: str | None = None) -> DataFrame:
    """Gold, silver and bronze rows per edition and region, by edition then best first."""
    counts = _medal_counts(ae, nr, ["games", "region"], weight)
    return counts.select("games", "nation", *COLOUR_COLUMNS).orderBy(F.col("games"), *_by_colour())


# 16, 17
def medal_leaders(ae: DataFrame, nr: DataFrame, with_total: bool = False, weight: str | None = None) -> DataFrame:
    """Per edition, the leading region of each colour as 'region - count' labels.

    Leaders are all regions with the largest positive count, so ties multiply the edition's
    rows (one per combination) and an edition lacking any colour has no row. ``with_total``
    adds the leader over all medal rows. One scan and one aggregation feed every colour; the
    window and the per-edition lists run over one row per (edition, region).
    """
    measures = {"gold": same_text("medal", "gold"), "silver": same_text("medal", "silver"),
                "bronze": same_text("medal", "bronze")}
    if with_total:
        measures["total"] = F.lit(True)
    medals = (_medal_rows(ae).select("games", "noc", "medal", *_weighted(weight))
                             .join(nr.select("noc", "region"), "noc", "inner"))
    counts = tally(medals, ["games", "region"], measures, weight)
    per_games = Window.partitionBy("games")
    for m in measures:
        counts = counts.withColumn(f"__max_{m}", F.max(m).over(per_games))
    leaders = counts.groupBy("games").agg(*[
        F.collect_list(F.when((F.col(m) == F.col(f"__max_{m}")) & (F.col(m) > 0), label("region", m))).alias(m)
        for m in measures])
    for m in measures:
        leaders = leaders.withColumn(m, F.explode(m))
    return leaders.select("games", *measures).orderBy("games")


def medal_leaders_with_total(ae: DataFrame, nr: DataFrame, weight: str | None = None) -> DataFrame:
    """``medal_leaders`` plus the region leading on all medals together."""
    return medal_leaders(ae, nr, with_total=True, weight=weight)


# 18
def medalists_without_gold(ae: DataFrame, nr: DataFrame, weight: str | None = None) -> DataFrame:
    """Per edition, regions with no gold but some silver and some bronze there."""
    counts = _medal_counts(ae, nr, ["games", "region"], weight)
    return (counts.where((F.col("gold_medals") == 0) & (F.col("silver_medals") > 0) & (F.col("bronze_medals") > 0))
                  .select("games", "nation", *COLOUR_COLUMNS)
                  .orderBy(F.col("games"), F.col("silver_medals").desc(), F.col("bronze_medals").desc()))


def nations_never_gold(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Over all editions, regions with no gold but some silver or bronze."""
    counts = _medal_counts(ae, nr, ["region"])
    return (counts.where((F.col("gold_medals") == 0) & ((F.col("silver_medals") + F.col("bronze_medals")) > 0))
                  .orderBy(F.col("silver_medals").desc(), F.col("bronze_medals").desc()))


# 20
def team_sport_medals_by_games(ae: DataFrame, team: str = "Verlandia", sport: str = "Hockey",
                               weight: str | None = None) -> DataFrame:
    """Medal rows per edition for one team in one sport, most first."""
    kept = _medal_rows(ae).where(same_text("team", team) & same_text("sport", sport))
    return (kept.groupBy("team", "sport", "games").agg(row_count(weight).alias("total_medals"))
                .orderBy(F.col("total_medals").desc()))


# The twenty questions in their published order, each with default parameters; the flag
# marks analyses that also read ``noc_regions``.
QUESTIONS = (
    ("games_count", games_count, False),
    ("games_list", games_list, False),
    ("nations_per_games", nations_per_games, False),
    ("participation_extremes", participation_extremes, False),
    ("nations_in_all_games", nations_in_all_games, True),
    ("sports_in_all_games", sports_in_all_games, False),
    ("sports_played_once", sports_played_once, False),
    ("sports_per_games", sports_per_games, False),
    ("sex_ratio", sex_ratio, False),
    ("medal_table", medal_table, True),
    ("medal_table_by_games", medal_table_by_games, True),
    ("medal_leaders", medal_leaders, True),
    ("medal_leaders_with_total", medal_leaders_with_total, True),
    ("medalists_without_gold", medalists_without_gold, True),
    ("team_sport_medals_by_games", team_sport_medals_by_games, False),
)


# Columns of the entry rollup, enough for every question that needs no athlete name.
ROLLUP_COLUMNS = ("games", "year", "season", "city", "noc", "sport", "team", "medal")
ROLLUP_WEIGHT = "entry_rows"
# Questions answered from the rollup: by distinct values, or by counts weighted with its row count.
FROM_ROLLUP_DISTINCT = frozenset({"games_count", "games_list", "nations_per_games", "participation_extremes",
                                  "nations_in_all_games", "sports_in_all_games", "sports_played_once",
                                  "sports_per_games"})
FROM_ROLLUP_WEIGHTED = frozenset({"medal_table", "medal_table_by_games", "medal_leaders", "medal_leaders_with_total",
                                  "medalists_without_gold", "team_sport_medals_by_games"})


def entry_rollup(ae: DataFrame) -> DataFrame:
    """Entries counted per distinct (edition, year, season, city, code, sport, team, medal).

    Its size depends on how many editions, codes, sports and teams there are, not on how many
    entries; fifteen of the twenty questions can be answered from it instead of the entries.
    """
    return ae.groupBy(*ROLLUP_COLUMNS).agg(F.count(F.lit(1)).alias(ROLLUP_WEIGHT))


# Jobs: read the delivered tables under ``data_dir`` and run one analysis.
def games_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_count(Tables(spark, data_dir).athlete_events)


def games_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_list(Tables(spark, data_dir).athlete_events)


def nations_per_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nations_per_games(Tables(spark, data_dir).athlete_events)


def participation_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return participation_extremes(Tables(spark, data_dir).athlete_events)


def nations_in_all_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return nations_in_all_games(t.athlete_events, t.noc_regions)


def sports_in_all_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sports_in_all_games(Tables(spark, data_dir).athlete_events)


def sports_played_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sports_played_once(Tables(spark, data_dir).athlete_events)


def sports_per_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sports_per_games(Tables(spark, data_dir).athlete_events)


def sex_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sex_ratio(Tables(spark, data_dir).athlete_events)


def medal_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_table(t.athlete_events, t.noc_regions)


def medal_table_by_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_table_by_games(t.athlete_events, t.noc_regions)


def medal_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_leaders(t.athlete_events, t.noc_regions)


def medal_leaders_with_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_leaders_with_total(t.athlete_events, t.noc_regions)


def medalists_without_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medalists_without_gold(t.athlete_events, t.noc_regions)


def nations_never_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return nations_never_gold(t.athlete_events, t.noc_regions)


def team_sport_medals_by_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_sport_medals_by_games(Tables(spark, data_dir).athlete_events)


def flagship_entry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-edition medal leaders with the all-medal leader; fails when there are no rows."""
    result = medal_leaders_with_total_job(spark, data_dir)
    if result.isEmpty():
        raise RuntimeError(f"medal leaders over {data_dir} produced no rows")
    return result


def nations_per_games_approx(ae: DataFrame) -> DataFrame:
    """Estimated distinct codes per edition from mergeable sketches, by edition.

    Exact while an edition has fewer than 16,384 codes; beyond that the relative error
    stays well inside 5%. Only one small sketch per edition and task is shuffled.
    """
    return approx_distinct_by(ae, ["games"], "noc", "total_nations").orderBy("games")


def nations_per_games_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nations_per_games_approx(Tables(spark, data_dir).athlete_events)


def athlete_medals_by_id(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Medal rows per athlete id, name and region, so namesakes with different ids stay apart.

    Unlisted codes keep their rows under a null region; an athlete who competed for several
    regions has a row per region. Ordered by total, then gold, descending. The id, name and region
    follow in the order, since equal totals are so many that one task would sort most rows.
    """
    medals = _medal_rows(ae).select("id", "name", "noc", "medal").join(nr.select("noc", "region"), "noc", "left")
    counts = tally(medals, ["id", "name", "region"], {**_colour_measures(), "total_medals": F.lit(True)})
    return (counts.withColumnRenamed("region", "nation")
                  .orderBy(F.col("total_medals").desc(), F.col("gold_medals").desc(), "id", "name", "nation"))


def medal_share_by_games(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Each region's share of an edition's medal rows, in basis points rounded half up.

    Counted over entries paired with ``noc_regions`` (unlisted codes dropped, a null region one
    group); the share is computed in integers, so it is exact. The window sees one row per
    edition and region.
    """
    medals = _medal_rows(ae).select("games", "noc").join(nr.select("noc", "region"), "noc", "inner")
    counts = medals.groupBy("games", "region").agg(F.count(F.lit(1)).alias("medal_rows"))
    edition = F.sum("medal_rows").over(Window.partitionBy("games"))
    share = F.call_function("div", F.col("medal_rows") * 20000 + F.col("__edition"), F.col("__edition") * 2)
    return (counts.withColumn("__edition", edition)
                  .select("games", F.col("region").alias("nation"), "medal_rows",
                          share.cast("bigint").alias("share_bp"))
                  .orderBy("games", F.col("medal_rows").desc()))


def athlete_medals_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return athlete_medals_by_id(t.athlete_events, t.noc_regions)


def medal_share_by_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_share_by_games(t.athlete_events, t.noc_regions)


def sport_medal_concentration(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Per sport and edition, how much of the medal rows the leading region won.

    Counted over entries paired with ``noc_regions`` (unlisted codes dropped, a null region one
    group). ``leader_share_bp`` is the leading region's share in basis points, rounded half up
    in integers. Most dominated first.
    """
    medals = _medal_rows(ae).select("sport", "games", "noc").join(nr.select("noc", "region"), "noc", "inner")
    per_region = medals.groupBy("sport", "games", "region").agg(F.count(F.lit(1)).alias("__n"))
    per_event = per_region.groupBy("sport", "games").agg(F.sum("__n").cast("bigint").alias("medal_rows"),
                                                         F.max("__n").alias("leader_rows"))
    share = F.call_function("div", F.col("leader_rows") * 20000 + F.col("medal_rows"), F.col("medal_rows") * 2)
    return (per_event.withColumn("leader_share_bp", share.cast("bigint"))
                     .orderBy(F.col("leader_share_bp").desc(), "sport", "games"))


def sport_medal_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sport_medal_concentration(t.athlete_events, t.noc_regions)


def medal_streaks(ae: DataFrame, nr: DataFrame) -> DataFrame:
    """Per region, sport and season, the longest run of consecutive editions with a medal.

    Editions of a season are numbered by year over all entries of that season; a region's run
    continues while it won at least one medal row in the sport at each next edition. Entries
    pair with ``noc_regions`` on the exact code (unlisted codes dropped, a null region one
    group). Windows run over one row per edition, or per region, sport and edition, so they
    stay small. Longest first.
    """
    editions = ae.select("season", "year").distinct()
    numbered = editions.withColumn("__k", F.dense_rank().over(Window.partitionBy("season").orderBy("year")))
    won = (_medal_rows(ae).select("noc", "sport", "season", "year")
                          .join(nr.select("noc", "region"), "noc", "inner")
                          .select("region", "sport", "season", "year").distinct()
                          .join(numbered, ["season", "year"], "inner"))
    run_of = Window.partitionBy("region", "sport", "season").orderBy("__k")
    islands = won.withColumn("__island", F.col("__k") - F.row_number().over(run_of))
    runs = islands.groupBy("region", "sport", "season", "__island").agg(F.count(F.lit(1)).alias("__len"))
    return (runs.groupBy("region", "sport", "season").agg(F.max("__len").cast("bigint").alias("longest_streak"))
                .withColumnRenamed("region", "nation")
                .orderBy(F.col("longest_streak").desc(), "nation", "sport", "season"))


def medal_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return medal_streaks(t.athlete_events, t.noc_regions)
