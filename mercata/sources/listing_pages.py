"""Film records from stored film-listing pages.

Each page row holds raw HTML with one ``div.lister-item-content`` block per film. The page
is split at those blocks and exploded, one row per block, and every field is pulled out
with a regular expression - all inside the JVM, so no HTML parser runs per row and pages
are processed wherever their partition lives. Expressions require a field's closing tag,
so a page cut off mid-record yields NULL for the fields it lost; a block whose own closing
``</div>`` is missing still yields its fields, because blocks end where the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_START = '<div class="lister-item-content">'

CATALOGUE_COLUMNS = ["title", "year", "minutes", "genres", "rating", "metascore",
                     "director", "actors", "votes", "gross"]

CATALOGUE_SCHEMA = ("title string, year int, minutes int, genres string, rating double, metascore int, "
                    "director string, actors string, votes bigint, gross double")


def _first(col: Column, pattern: str) -> Column:
    """First capture of ``pattern`` in ``col``, NULL when there is none."""
    return F.try_element_at(F.regexp_extract_all(col, F.lit(pattern), 1), F.lit(1))


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def listing_blocks(pages: DataFrame, html: str = "html") -> DataFrame:
    """One row per record block: the page's other columns plus ``block_no`` and ``block``."""
    keep = [c for c in pages.columns if c != html]
    return pages.select(*keep, F.posexplode(F.split(F.col(html), BLOCK_START)).alias("block_no", "block")) \
        .where(F.col("block_no") > 0)


def parse_block(block: Column) -> list[Column]:
    """The ten catalogue fields of one record block, typed, as named Columns."""
    header = _first(block, r"(?s)<h3[^>]*>(.*?)</h3>")
    title = _first(header, r"(?s)<a [^>]*>(.*?)</a>")
    year_text = _first(header, r'<span class="lister-item-year[^"]*">([^<]*)</span>')
    year = F.try_element_at(F.regexp_extract_all(year_text, F.lit(r"(\d{4})"), 1), F.lit(-1))
    minutes = _first(block, r'<span class="runtime">(\d+) min')
    genres = _strip(_first(block, r'(?s)<span class="genre">(.*?)</span>'))
    rating = _first(block, r'<span class="ipl-rating-star__rating">([^<]*)</span>')
    metascore = _strip(_first(block, r'<span class="metascore[^"]*">([^<]*)</span>'))
    people = _first(block, r'(?s)<p class="text-muted text-small">(.*?)</p>')
    links = F.regexp_extract_all(people, F.lit(r"(?s)<a [^>]*>(.*?)</a>"), 1)
    director = F.try_element_at(links, F.lit(1))
    actors = F.when(people.isNotNull(), F.array_join(F.slice(links, 2, F.greatest(F.size(links) - 1, F.lit(0))),
                                                     ", "))
    nv = F.regexp_extract_all(block, F.lit(r'<span name="nv"[^>]*>([^<]*)</span>'), 1)
    votes = F.regexp_replace(F.try_element_at(nv, F.lit(1)), ",", "")
    gross = F.regexp_replace(F.try_element_at(nv, F.lit(2)), r"[$M]", "")
    return [
        title.alias("title"),
        year.try_cast("int").alias("year"),
        minutes.try_cast("int").alias("minutes"),
        genres.alias("genres"),
        rating.try_cast("double").alias("rating"),
        metascore.try_cast("int").alias("metascore"),
        director.alias("director"),
        F.when(director.isNotNull(), actors).alias("actors"),
        votes.try_cast("bigint").alias("votes"),
        gross.try_cast("double").alias("gross"),
    ]


def extract_records(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Every film record of every page (a page fetched twice yields its records twice)."""
    blocks = listing_blocks(pages.select(*(keep or []), html), html)
    return blocks.select(*(keep or []), *parse_block(F.col("block")))


def null_counts(records: DataFrame) -> DataFrame:
    """Missing values per catalogue field, before incomplete records are dropped."""
    counts = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATALOGUE_COLUMNS])
    return counts.unpivot([], CATALOGUE_COLUMNS, "field", "n_missing")


def clean_catalogue(records: DataFrame) -> DataFrame:
    """Drop records with any missing field and keep exact repeats once."""
    return records.select(*CATALOGUE_COLUMNS).na.drop("any").distinct()


# DuckDB form of the extraction, the start of each catalogue report's reference SQL.
CATALOGUE_SQL = r"""
WITH blocks AS (
    SELECT unnest(string_split(html, '<div class="lister-item-content">')[2:]) AS block FROM listing_pages
), parts AS (
    SELECT block,
           regexp_extract_all(block, '(?s)<h3[^>]*>(.*?)</h3>', 1)[1] AS header,
           regexp_extract_all(block, '(?s)<p class="text-muted text-small">(.*?)</p>', 1)[1] AS people,
           regexp_extract_all(block, '<span name="nv"[^>]*>([^<]*)</span>', 1) AS nv
    FROM blocks
), fields AS (
    SELECT regexp_extract_all(header, '(?s)<a [^>]*>(.*?)</a>', 1)[1] AS title,
           TRY_CAST(regexp_extract_all(regexp_extract_all(header,
               '<span class="lister-item-year[^"]*">([^<]*)</span>', 1)[1], '(\d{4})', 1)[-1] AS INTEGER) AS year,
           TRY_CAST(regexp_extract_all(block, '<span class="runtime">(\d+) min', 1)[1] AS INTEGER) AS minutes,
           regexp_replace(regexp_extract_all(block, '(?s)<span class="genre">(.*?)</span>', 1)[1],
                          '^\s+|\s+$', '', 'g') AS genres,
           TRY_CAST(regexp_extract_all(block, '<span class="ipl-rating-star__rating">([^<]*)</span>', 1)[1]
                    AS DOUBLE) AS rating,
           TRY_CAST(regexp_replace(regexp_extract_all(block, '<span class="metascore[^"]*">([^<]*)</span>', 1)[1],
                    '^\s+|\s+$', '', 'g') AS INTEGER) AS metascore,
           regexp_extract_all(people, '(?s)<a [^>]*>(.*?)</a>', 1)[1] AS director,
           CASE WHEN regexp_extract_all(people, '(?s)<a [^>]*>(.*?)</a>', 1)[1] IS NOT NULL
                THEN array_to_string(regexp_extract_all(people, '(?s)<a [^>]*>(.*?)</a>', 1)[2:], ', ') END
               AS actors,
           TRY_CAST(replace(nv[1], ',', '') AS BIGINT) AS votes,
           TRY_CAST(regexp_replace(nv[2], '[$M]', '', 'g') AS DOUBLE) AS gross
    FROM parts
), catalogue AS (
    SELECT DISTINCT * FROM fields
    WHERE title IS NOT NULL AND year IS NOT NULL AND minutes IS NOT NULL AND genres IS NOT NULL
      AND rating IS NOT NULL AND metascore IS NOT NULL AND director IS NOT NULL AND actors IS NOT NULL
      AND votes IS NOT NULL AND gross IS NOT NULL
)"""
