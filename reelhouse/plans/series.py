"""Movie series analysis: compare sequels with the first movie in their series."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.dates import day_first_date
from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.nesting import with_parsed_records
from reelhouse.plans.load_rules import MOVIES_LOAD, PROFIT
from reelhouse.sources.tables import read_table


def sequel_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profit and rating of each series' first movie with the averages of its sequels.

    Includes only loaded movies with a valid release date, and series with at least two such movies.
    """
    raw_movies = read_table(spark, data_dir, "movies_raw").selectExpr(
        "src_pos",
        *MOVIES_LOAD.cells,
        "concat('[', belongs_to_collection, ']') AS series",
    )
    valid_movies = MOVIES_LOAD.assess(raw_movies).filter(
        "reason IS NULL AND series IS NOT NULL"
    )
    series_movies = with_parsed_records(valid_movies, "series").selectExpr(
        "if(size(records) = 1, records[0], NULL) AS series",
        f"{day_first_date('release_date')} AS released",
        "id_movies",
        f"{PROFIT} AS profit",
        "rating_value AS rating",
    )
    series_totals = (
        series_movies.filter("series IS NOT NULL AND released IS NOT NULL")
        .groupBy(*to_aliased_columns(id_series="series.id"))
        .agg(
            *to_aliased_columns(
                name_series="min(series.name)",
                n_sequels="count(*) - 1",
                first="min(struct(released, id_movies, profit, rating))",
                profit="sum(profit)",
                rating="sum(rating)",
            )
        )
    )
    return series_totals.filter("n_sequels > 0").selectExpr(
        "id_series",
        "name_series",
        "first.id_movies AS first_movie",
        "first.profit AS first_profit",
        "first.rating AS first_rating",
        "n_sequels",
        "(profit - first.profit) / n_sequels AS mean_sequel_profit",
        "(rating - first.rating) / n_sequels AS mean_sequel_rating",
    )
