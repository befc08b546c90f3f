"""Schemas of the export files and the two curated tables."""

from reelhouse.operators.constraints import TableSpec, longer_than, outside_int32

# Named columns of an export record, in file order.
EXPORT_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "external_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "release_status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
# The three trailing columns, which have blank headers.
OVERFLOW_COLUMNS = ("unnamed_24", "unnamed_25", "unnamed_26")
RAW_COLUMNS = EXPORT_COLUMNS + OVERFLOW_COLUMNS

DELIMITER = ";"
STANDARD_HEADER = DELIMITER.join(EXPORT_COLUMNS) + DELIMITER * len(OVERFLOW_COLUMNS)

# Columns read by the two loads: the id plus these movie attributes.
MOVIE_SOURCE_COLUMNS = (
    "title",
    "revenue",
    "budget",
    "release_date",
    "vote_average",
    "vote_count",
    "genres",
)
LOADED_COLUMNS = ("id", *MOVIE_SOURCE_COLUMNS)

# Maximum string lengths in the curated tables, in characters.
MAX_TITLE_LENGTH = 255
MAX_RELEASE_DATE_LENGTH = 15
MAX_PROFIT_TEXT_LENGTH = 50
MAX_GENRE_NAME_LENGTH = 255

# Database and table names used to query the curated tables from SQL.
DATABASE = "moviesdb"
SQL_TABLE_NAMES = {"movies": "moviesdb.tbl_movies", "genres": "moviesdb.tbl_genres"}

MOVIES = TableSpec(
    name="movies",
    columns={
        "id_movies": "bigint",
        "title": "string",
        "revenue": "double",
        "budget": "double",
        "release_date": "string",
        "vote_average": "double",
        "vote_count": "int",
        "lucro": "string",
    },
    key=("id_movies",),
    checks={
        "id_range": outside_int32("id_movies"),
        "title_length": longer_than("title", MAX_TITLE_LENGTH),
        "date_length": longer_than("release_date", MAX_RELEASE_DATE_LENGTH),
        "votes_range": outside_int32("vote_count"),
        "profit_length": longer_than("lucro", MAX_PROFIT_TEXT_LENGTH),
    },
    text_lengths={
        "title": MAX_TITLE_LENGTH,
        "release_date": MAX_RELEASE_DATE_LENGTH,
        "lucro": MAX_PROFIT_TEXT_LENGTH,
    },
)

GENRES = TableSpec(
    name="genres",
    columns={"id_genres": "bigint", "name_genres": "string", "id_movies": "bigint"},
    key=("id_genres", "id_movies"),
    checks={
        "id_range": outside_int32("id_genres", "id_movies"),
        "name_length": longer_than("name_genres", MAX_GENRE_NAME_LENGTH),
    },
    text_lengths={"name_genres": MAX_GENRE_NAME_LENGTH},
)


def build_string_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)
