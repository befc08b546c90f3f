"""Production company reports: financial performance and influence in the co-production graph."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.sql import to_aliased_columns
from reelhouse.operators.nesting import with_parsed_records
from reelhouse.operators.pagerank import team_pagerank
from reelhouse.plans.identity import get_first_records
from reelhouse.plans.load_rules import MOVIES_LOAD, PROFIT
from reelhouse.sources.tables import read_table

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's loaded movie count, total revenue, total budget and most profitable movie.

    A movie's full revenue and budget are attributed once to each of its companies.
    """
    raw = read_table(spark, data_dir, "movies_raw").selectExpr(
        "src_pos", *MOVIES_LOAD.cells, "production_companies"
    )
    movies = with_parsed_records(
        MOVIES_LOAD.assess(raw).filter("reason IS NULL"), "production_companies"
    )
    # Sort the array so that duplicate companies are adjacent and can be counted once.
    movie_companies = (
        movies.selectExpr("*", "sort_array(records) AS companies")
        .selectExpr("*", "posexplode(companies) AS (position, company)")
        .selectExpr(
            "*",
            "company.id AS id_company",
            "NOT company.id <=> get(companies, position - 1).id AS is_first",
        )
    )
    return movie_companies.groupBy("id_company").agg(
        *to_aliased_columns(
            name_company="min(company.name)",
            n_movies="count_if(is_first)",
            total_revenue="sum(revenue_value) FILTER (WHERE is_first)",
            total_budget="sum(budget_value) FILTER (WHERE is_first)",
            best_movie=f"min(struct(-{PROFIT}, id_movies)).id_movies",
        )
    )


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted PageRank and partner count of each company in the co-production graph.

    Two companies are partners if they share a movie; the edge weight is the number of shared movies.
    """
    movies = get_first_records(
        read_table(spark, data_dir, "movies_raw"), "production_companies"
    )
    teams = (
        with_parsed_records(movies, "production_companies")
        .selectExpr("id_movies", "sort_array(array_distinct(records.id)) AS members")
        .filter("size(members) > 1")
        .groupBy("members")
        .agg(*to_aliased_columns(team="min(id_movies)", weight="count(*)"))
    )
    ranks = team_pagerank(teams, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING)
    return ranks.toDF("id_company", "n_partners", "influence")
