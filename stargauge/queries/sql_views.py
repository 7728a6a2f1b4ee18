"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB queries."""


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing spaces and control characters from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def two_decimals_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to a 32-bit float and formats it with two decimals.

    Rounds half up explicitly, which ``printf`` alone would not do.
    """
    float_expr = f"({expr})::FLOAT::DOUBLE"
    rounded_expr = f"sign({float_expr}) * floor(abs({float_expr}) * 100 + 0.5) / 100"
    return f"coalesce(printf('%.2f', {rounded_expr}), 'NaN')"


def shortest_decimal_sql(expr: str) -> str:
    """Build SQL that formats ``expr`` with the fewest decimals that round-trip as a 32-bit float."""
    float_expr = f"({expr})::FLOAT"
    candidates_expr = f"[printf('%.' || digits || 'f', {float_expr}::DOUBLE) FOR digits IN range(1, 20)]"
    return f"coalesce([text FOR text IN {candidates_expr} IF text::FLOAT = {float_expr}][1], 'NA')"


def place(order_by: str, partition_by: str = "") -> str:
    """Build a ``row_number()`` window expression with the given ordering and optional partitioning."""
    return f"row_number() OVER ({f'PARTITION BY {partition_by} ' if partition_by else ''}ORDER BY {order_by})::INT"


AGE_BAND_EXPR = """CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
                   WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END"""

HISTORY_CTES = f"""
votes AS (
    SELECT *, make_timestamp(epoch_us(rated_at))::DATE AS rated_on
    FROM ratings WHERE isfinite(rating)),
dated AS (SELECT * FROM votes WHERE rated_at IS NOT NULL),
scores AS (SELECT user_id, movie_id, avg(rating) AS score FROM votes GROUP BY ALL),
means AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM votes GROUP BY 1),
catalogue AS (SELECT movie_id, max(title) AS title, max(genres) AS genres FROM movies GROUP BY 1),
movie_genres AS (
    SELECT DISTINCT movie_id, {trim_sql("piece")} AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM catalogue)
    WHERE genre <> ''),
raters AS (
    SELECT *, {AGE_BAND_EXPR} AS age_band
    FROM (SELECT user_id, max(gender) AS gender, max(age) AS age, max(occupation) AS occupation
          FROM users GROUP BY 1)),
audiences AS (SELECT * FROM raters WHERE gender IN ('M', 'F') AND age IS NOT NULL)"""


def explode_genres_sql(movies_table: str) -> str:
    """Build a subquery that explodes each genre list in ``movies_table`` into one row per entry."""
    return f"""(
    SELECT * EXCLUDE (piece), {trim_sql("piece")} AS genre
    FROM (SELECT *, unnest(string_split(rtrim(genres, '|'), '|')) AS piece
          FROM {movies_table} WHERE rtrim(genres, '|') <> ''))"""


def _parse_fields_sql(
    table: str, min_fields: int, invalid_number_predicate: str
) -> str:
    return f"""(
    SELECT *, CASE WHEN {trim_sql("line")} = '' THEN 'blank' WHEN len(f) < {min_fields} THEN 'short'
                   WHEN {invalid_number_predicate} THEN 'bad_number' ELSE 'ok' END AS status
    FROM (SELECT *, list_transform(string_split(rtrim({trim_sql("line")}, ','), ','),
                                   lambda field: {trim_sql("field")}) AS f
          FROM {table}))"""


_INVALID_RATING_PREDICATE = r"""NOT (regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(f[3] AS DOUBLE)), false))"""
_INVALID_AGE_PREDICATE = """f[3] <> '' AND NOT (regexp_full_match(f[3], '[+-]?[0-9]+')
                                  AND try_cast(f[3] AS INT) IS NOT NULL)"""


def build_delivery_ctes(source_template: str = "{}") -> str:
    """Build CTEs for the parsed lines and valid rows of the delivered files.

    ``source_template`` is a format string applied to the name of each raw line table.
    """
    return f"""
movie_fields AS {_parse_fields_sql(source_template.format("movie_lines"), 2, "false")},
rating_fields AS {_parse_fields_sql(source_template.format("rating_lines"), 3, _INVALID_RATING_PREDICATE)},
user_fields AS {_parse_fields_sql(source_template.format("user_lines"), 4, _INVALID_AGE_PREDICATE)},
new_movies AS (
    SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres FROM movie_fields WHERE status = 'ok'),
new_ratings AS (
    SELECT f[1] AS user_id, f[2] AS movie_id, try_cast(f[3] AS DOUBLE) AS rating,
           to_timestamp(try_cast(regexp_extract(f[4], '^[0-9]{{1,10}}$') AS BIGINT)) AS rated_at
    FROM rating_fields WHERE status = 'ok'),
new_users AS (
    SELECT f[1] AS user_id, f[2] AS gender, try_cast(f[3] AS INT) AS age, f[4] AS occupation,
           f[5] AS zip
    FROM user_fields WHERE status = 'ok')"""


DELIVERY_CTES = build_delivery_ctes()

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^;\n]*)'
_CSV_RECORD_PATTERN = rf"{_CSV_FIELD_PATTERN}(?:;{_CSV_FIELD_PATTERN})*\n"

CSV_RECORD_CTES = rf"""
csv_lines AS (
    SELECT unnest(regexp_extract_all(regexp_replace(csv_text, '\r\n?', chr(10), 'g') || chr(10),
                                     '{_CSV_RECORD_PATTERN}')) AS record
    FROM review_files),
csv_records AS (
    SELECT f[1] AS id, f[2] AS review, f[3] AS aspect, f[4] AS category, f[5] AS sentiment
    FROM (SELECT list_transform(
              regexp_extract_all(record, '({_CSV_FIELD_PATTERN})[;\n]', 1),
              lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')) AS f
          FROM csv_lines)
    WHERE coalesce(id, review, aspect, category, sentiment) IS NOT NULL)"""

SCRUBBED_REVIEW_EXPR = trim_sql(
    r"""regexp_replace(review, '[",.!?:;()\[\]+\-*/\n\r]', ' ', 'g')"""
)


def build_review_ctes(source: str = "reviews") -> str:
    """Build CTEs for each stage of cleaning the reviews in ``source``."""
    return f"""
valid AS (
    SELECT id, review, nullif(aspect, '') AS aspect, nullif(category, '') AS category,
           nullif(sentiment, '') AS sentiment
    FROM {source} WHERE id NOT IN ('', 'id') AND review <> ''),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, aspect, category, sentiment,
           list_filter(string_split(lower({SCRUBBED_REVIEW_EXPR}), ' '), lambda piece: piece <> '') AS words
    FROM valid),
pieces AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM split),
tokens AS (SELECT * FROM pieces ANTI JOIN stopwords ON word = stopword),
cleaned AS (
    SELECT id, string_agg(word, ',' ORDER BY word) AS review, aspect, category, sentiment
    FROM tokens GROUP BY id, aspect, category, sentiment),
successors AS (
    SELECT *, lead(word) OVER text AS next_word, lead(word_no) OVER text = word_no + 1 AS touching
    FROM tokens WINDOW text AS (PARTITION BY row_no ORDER BY word_no))"""


REVIEW_CTES = build_review_ctes()
