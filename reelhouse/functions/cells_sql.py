"""Independent DuckDB SQL implementations of the scalar functions, used to cross-check the Spark versions."""

_MISSING_MARKERS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# Grammar for record lists with scalar values only; nested values under extra keys are not supported.
_STRING_PATTERN = r"""(?:'(?:[^'\\\r\n]|\\.)*'|"(?:[^"\\\r\n]|\\.)*")"""
_SCALAR_PATTERN = rf"(?:{_STRING_PATTERN}|-?[0-9]+(?:\.[0-9]*)?|None|True|False)"
_KEY_VALUE_PATTERN = rf"\s*{_STRING_PATTERN}\s*:\s*{_SCALAR_PATTERN}\s*"
_DICT_PATTERN = rf"\{{{_KEY_VALUE_PATTERN}(?:,{_KEY_VALUE_PATTERN})*,?\s*\}}"
_LIST_PATTERN = rf"\s*(?:\[\s*(?:{_DICT_PATTERN}\s*,\s*)*(?:{_DICT_PATTERN}\s*)?\]|\(\s*(?:(?:{_DICT_PATTERN}\s*,\s*)+(?:{_DICT_PATTERN}\s*)?)?\))\s*"


def missing(cell: str) -> str:
    return f"(coalesce({cell}, '') IN ({_MISSING_MARKERS_SQL}))"


def null_if_missing(cell: str) -> str:
    return f"(CASE WHEN NOT {missing(cell)} THEN {cell} END)"


def parse_id(cell: str) -> str:
    return f"(CASE WHEN regexp_full_match({cell}, '[0-9]+') THEN try_cast({cell} AS BIGINT) END)"


def number(cell: str) -> str:
    is_numeric = rf"regexp_full_match({cell}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"(CASE WHEN {is_numeric} AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END)"


def has_date_format(cell: str) -> str:
    return rf"coalesce(regexp_matches({cell}, '\p{{Nd}}{{2}}/\p{{Nd}}{{2}}/\p{{Nd}}{{4}}'), false)"


def parse_date(cell: str, date_format: str = "%d/%m/%Y") -> str:
    parsed = f"try_strptime({cell}, '{date_format}')"
    return f"(CASE WHEN strftime({parsed}, '{date_format}') = {cell} AND year({parsed}) >= 1600 THEN {parsed}::DATE END)"


def extract_year(cell: str) -> str:
    return f"year({parse_date(cell)})::INT"


def fits_int32(value: str) -> str:
    return f"({value} BETWEEN -2147483648 AND 2147483647)"


def format_dollars(amount: str) -> str:
    return f"('$' || format('{{:,.2f}}', {amount}))"


def whole_profit(text: str) -> str:
    digits = f"regexp_extract(translate({text}, '$,', ''), '^ *([+-]?[0-9]+)', 1)"
    return f"least(greatest(coalesce(try_cast({digits} AS HUGEINT), 0), {-(2**63)}), {2**63 - 1})::BIGINT"


def with_parsed_records(relation: str, cell: str) -> str:
    """Add a ``records`` column holding a list of ``(id, name)`` structs, or null if the cell cannot be parsed."""

    def extract_value(key: str) -> str:
        return rf"""regexp_extract(d, $re$^\{{(?:{_KEY_VALUE_PATTERN},)*\s*['"]{key}['"]\s*:\s*({_SCALAR_PATTERN})$re$, 1)"""

    unescaped_name = r"""array_to_string(list_transform(
        regexp_extract_all(e.name[2:-2], '\\x..|\\u....|\\U.{8}|\\.|[^\\]+'),
        lambda t: CASE
            WHEN t[1] <> '\' THEN t
            WHEN t[2] IN ('x', 'u', 'U') THEN chr(('0x' || t[3:])::INT)
            WHEN t[2] IN ('n', 'r', 't', '\', '''', '"') THEN translate(t[2], 'nrt', chr(10) || chr(13) || chr(9))
            ELSE t END), '')"""
    is_valid_id = (
        """regexp_full_match(e.id, $re$-?(0|[1-9][0-9]*)|'[0-9]+'|"[0-9]+"$re$)"""
    )
    id_value = """try_cast(trim(e.id, '''"') AS BIGINT)"""
    is_valid_name = """(e.name = 'None' OR e.name[1] IN ('''', '"'))"""
    return f"""(
        SELECT * EXCLUDE (entries), CASE
            WHEN regexp_full_match({cell}, $re${_LIST_PATTERN}$re$)
                AND len(list_filter(entries, lambda e: {is_valid_id} AND {id_value} IS NOT NULL AND {is_valid_name})) = len(entries)
            THEN list_transform(entries, lambda e: {{'id': {id_value}, 'name': if(e.name = 'None', NULL, {unescaped_name})}})
            END AS records
        FROM (
            SELECT *, list_transform(
                regexp_extract_all({cell}, $re${_DICT_PATTERN}$re$),
                lambda d: {{'id': {extract_value("id")}, 'name': {extract_value("name")}}}) AS entries
            FROM {relation}))"""
