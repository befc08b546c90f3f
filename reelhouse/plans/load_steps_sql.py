"""DuckDB SQL for the individual load and report steps."""

from reelhouse.functions.cells_sql import (
    has_date_format,
    format_dollars,
    missing,
    number,
    null_if_missing,
    parse_id,
    whole_profit,
)
from reelhouse.plans.export_audits_sql import (
    PARSED_GENRE_LISTS,
    TYPED_RAW_COLUMNS,
    explode_list_items,
)
from reelhouse.plans.reports_sql import GENRE_RANK_EXPR

_MOVIE_SOURCE_COLUMNS = (
    "id",
    "title",
    "revenue",
    "budget",
    "release_date",
    "vote_average",
    "vote_count",
)

SELECTED_MOVIE_COLUMNS = (
    f"SELECT src_pos, {', '.join(_MOVIE_SOURCE_COLUMNS)} FROM movies_raw"
)
WITHOUT_UNNAMED_COLUMNS = (
    "SELECT * EXCLUDE (unnamed_24, unnamed_25, unnamed_26) FROM movies_raw"
)
RENAMED_MOVIE_COLUMNS = (
    f"SELECT * RENAME (id AS id_movies) FROM ({SELECTED_MOVIE_COLUMNS})"
)

COMPLETE_RECORDS = f"{SELECTED_MOVIE_COLUMNS} WHERE NOT ({' OR '.join(map(missing, _MOVIE_SOURCE_COLUMNS))})"
RECORDS_WITHOUT_EMPTY_LIST = "SELECT src_pos, id, genres FROM movies_raw WHERE ('[]' IN (id, genres)) IS NOT TRUE"
RECORDS_WITH_VALID_ID = f"{SELECTED_MOVIE_COLUMNS} WHERE {parse_id('id')} IS NOT NULL"
RECORDS_WITHOUT_DATE_IN_REVENUE = (
    f"{SELECTED_MOVIE_COLUMNS} WHERE NOT {has_date_format('revenue')}"
)
DATED_RECORDS = f"{SELECTED_MOVIE_COLUMNS} WHERE {has_date_format('release_date')}"
MOVIES_WITH_SEVERAL_VOTES = "SELECT * FROM stored_movies WHERE vote_count > 1"

TYPED_IDS = f"SELECT src_pos, id, {parse_id('id')} AS id_movies FROM movies_raw"
TYPED_AMOUNTS = (
    f"SELECT src_pos, revenue, budget, vote_average FROM ({TYPED_RAW_COLUMNS})"
)
TYPED_VOTE_COUNTS = f"SELECT src_pos, vote_count FROM ({TYPED_RAW_COLUMNS})"
RELEASE_DATE_TEXTS = (
    f"SELECT src_pos, {null_if_missing('release_date')} AS release_date FROM movies_raw"
)

PROFITS = f"SELECT src_pos, {number('revenue')} - {number('budget')} AS profit FROM movies_raw"
NONZERO_PROFITS = f"{PROFITS} WHERE profit <> 0"
PROFIT_TEXTS = f"SELECT src_pos, if(isfinite(profit), {format_dollars('profit')}, NULL) AS lucro FROM ({PROFITS})"
PLAIN_PROFIT_TEXTS = (
    "SELECT id_movies, translate(lucro, '$,', '') AS profit_text FROM stored_movies"
)
WHOLE_DOLLAR_PROFITS = (
    f"SELECT id_movies, {whole_profit('lucro')} AS whole_profit FROM stored_movies"
)

GENRE_ARRAYS = f"SELECT src_pos, id_genres, name_genres FROM ({PARSED_GENRE_LISTS})"
KEYED_GENRE_ARRAYS = (
    f"SELECT * EXCLUDE (id) FROM ({TYPED_IDS}) JOIN ({GENRE_ARRAYS}) USING (src_pos)"
)
LISTED_GENRE_IDS = (
    f"SELECT src_pos, item_no, item.id AS id_genres FROM {explode_list_items('genres')}"
)
LISTED_GENRES = f"""
SELECT src_pos, id_movies, item_no, item.id AS id_genres, item.name AS name_genres FROM {explode_list_items("genres")}
"""

RATED_GENRE_ROWS = """
SELECT id_genres, id_movies, title, vote_average, vote_count FROM stored_genres JOIN stored_movies USING (id_movies)
"""
GENRE_FREQUENCIES = "SELECT id_genres, count(*) AS qtd_repete_genero FROM stored_genres GROUP BY id_genres"
TOP_THREE_PER_GENRE = f"SELECT *, {GENRE_RANK_EXPR}::INT AS place FROM ({RATED_GENRE_ROWS}) QUALIFY place <= 3"
MOST_VOTED = "SELECT * FROM stored_movies ORDER BY vote_count DESC, id_movies LIMIT 10"
