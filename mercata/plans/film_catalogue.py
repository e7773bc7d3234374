"""Film catalogue: build it from stored listing pages, then report on it.

``movie_catalogue_build`` is the full job - extract, report missing fields, drop incomplete
and repeated records, write the catalogue as CSV with a header and read it back with the
declared types. The reports start from the same cleaned records (:func:`catalogue`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..operators.topk import top_k
from ..session import scratch_dir
from ..sources import listing_pages as lp
from ..sources.csv_io import csv_sink, csv_load_typed
from ..sources.tables import read_table

C = lp.CATALOGUE_SQL


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete film records, exact repeats once."""
    return lp.clean_catalogue(lp.extract_records(read_table(spark, tables_dir, "listing_pages")))


def movie_catalogue_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract, clean, write and re-read the film catalogue.

    Writes ``<out>/null_counts`` (missing values per field before dropping) and
    ``<out>/catalogue`` (CSV with a header), then returns the catalogue read back with its
    declared types. ``out_dir`` defaults to a new folder under the session's checkpoint root.
    """
    out = out_dir or scratch_dir(spark, "film-catalogue")
    records = lp.extract_records(read_table(spark, tables_dir, "listing_pages"))
    lp.null_counts(records).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "null_counts"))
    path = os.path.join(out, "catalogue")
    csv_sink(lp.clean_catalogue(records), path)
    return csv_load_typed(spark, path, lp.CATALOGUE_SCHEMA)


MOVIE_CATALOGUE_BUILD_SQL = C + "\nSELECT * FROM catalogue"


def long_movies(spark: SparkSession, tables_dir: str, minutes: int = 180) -> DataFrame:
    """Films whose runtime is at least ``minutes``."""
    return catalogue(spark, tables_dir).where(F.col("minutes") >= minutes).select("title", "minutes")


LONG_MOVIES_SQL = C + "\nSELECT title, minutes FROM catalogue WHERE minutes >= 180"


def years_by_average_votes(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` release years with the highest mean vote count."""
    per = catalogue(spark, tables_dir).groupBy("year").agg(
        (F.sum("votes").cast("double") / F.count("votes")).alias("avg_votes"))
    return top_k(per, [F.col("avg_votes").desc(), F.col("year")], k).select("position", "year", "avg_votes")


YEARS_BY_AVERAGE_VOTES_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY avg_votes DESC, year) AS INTEGER) AS position, year, avg_votes
FROM (SELECT year, CAST(sum(votes) AS DOUBLE) / count(votes) AS avg_votes FROM catalogue GROUP BY year)
ORDER BY avg_votes DESC, year LIMIT 15"""


def years_by_average_gross(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` release years with the highest mean gross (millions)."""
    per = catalogue(spark, tables_dir).groupBy("year").agg(F.avg("gross").alias("avg_gross"))
    return top_k(per, [F.col("avg_gross").desc(), F.col("year")], k).select("position", "year", "avg_gross")


YEARS_BY_AVERAGE_GROSS_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY avg_gross DESC, year) AS INTEGER) AS position, year, avg_gross
FROM (SELECT year, avg(gross) AS avg_gross FROM catalogue GROUP BY year)
ORDER BY avg_gross DESC, year LIMIT 15"""


def director_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per director, highest first."""
    return catalogue(spark, tables_dir).groupBy("director").agg(F.avg("rating").alias("avg_rating")) \
        .orderBy(F.col("avg_rating").desc())


DIRECTOR_AVERAGE_RATING_SQL = C + "\nSELECT director, avg(rating) AS avg_rating FROM catalogue GROUP BY director"


def _by_votes_title():
    return [F.col("votes").desc(), F.col("title")]


def longest_movies(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` films with the longest runtime (ties: more votes, then title)."""
    return top_k(catalogue(spark, tables_dir), [F.col("minutes").desc()] + _by_votes_title(), k) \
        .select("position", "title", "minutes")


LONGEST_MOVIES_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY minutes DESC, votes DESC, title) AS INTEGER) AS position, title, minutes
FROM catalogue ORDER BY minutes DESC, votes DESC, title LIMIT 15"""


def top_grossing_movies(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` films with the highest gross (ties: more votes, then title)."""
    return top_k(catalogue(spark, tables_dir), [F.col("gross").desc()] + _by_votes_title(), k) \
        .select("position", "title", "gross")


TOP_GROSSING_MOVIES_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY gross DESC, votes DESC, title) AS INTEGER) AS position, title, gross
FROM catalogue ORDER BY gross DESC, votes DESC, title LIMIT 15"""


def movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of films per release year."""
    return catalogue(spark, tables_dir).groupBy("year").agg(F.count(F.lit(1)).alias("movie_count"))


MOVIES_PER_YEAR_SQL = C + "\nSELECT year, count(*) AS movie_count FROM catalogue GROUP BY year"


def highest_grossing_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film at the maximum gross, all columns."""
    cat = catalogue(spark, tables_dir)
    top = cat.agg(F.max("gross").alias("gross"))
    return cat.join(F.broadcast(top), "gross").select(*lp.CATALOGUE_COLUMNS)


HIGHEST_GROSSING_MOVIES_SQL = C + "\nSELECT * FROM catalogue WHERE gross = (SELECT max(gross) FROM catalogue)"


def yearly_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per release year, highest first."""
    return catalogue(spark, tables_dir).groupBy("year").agg(F.avg("rating").alias("avg_rating")) \
        .orderBy(F.col("avg_rating").desc())


YEARLY_AVERAGE_RATING_SQL = C + "\nSELECT year, avg(rating) AS avg_rating FROM catalogue GROUP BY year"


def genre_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per whole genre-combination string."""
    return catalogue(spark, tables_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("movie_count"))


GENRE_COMBINATION_COUNTS_SQL = C + "\nSELECT genres, count(*) AS movie_count FROM catalogue GROUP BY genres"


def genre_counts_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films per single genre, splitting the comma-separated lists (each film once per genre)."""
    parts = F.array_distinct(F.filter(F.transform(F.split("genres", ","), lambda g: F.trim(g)),
                                      lambda g: g != ""))
    return catalogue(spark, tables_dir).select(F.explode(parts).alias("genre")) \
        .groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


GENRE_COUNTS_SPLIT_SQL = C + """
SELECT genre, count(*) AS movie_count FROM (
    SELECT DISTINCT c.rowid_ AS r, trim(g) AS genre
    FROM (SELECT row_number() OVER () AS rowid_, genres FROM catalogue) c,
         unnest(string_split(c.genres, ',')) AS t(g))
WHERE genre <> '' GROUP BY genre"""


def recent_liked_genres(spark: SparkSession, tables_dir: str, year: int = 2005, rating: float = 8) -> DataFrame:
    """Genres and rating of films released after ``year`` and rated above ``rating``."""
    return catalogue(spark, tables_dir).where((F.col("year") > year) & (F.col("rating") > rating)) \
        .select("genres", "rating")


RECENT_LIKED_GENRES_SQL = C + "\nSELECT genres, rating FROM catalogue WHERE year > 2005 AND rating > 8"


def column_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest title (binary order) and the greatest gross, taken independently."""
    return catalogue(spark, tables_dir).agg(F.max("title").alias("max_title"), F.max("gross").alias("max_gross"))


COLUMN_MAXIMA_SQL = C + "\nSELECT max(title) AS max_title, max(gross) AS max_gross FROM catalogue"


def top_director_cast(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Director, actors and gross of the ``k`` top-grossing films."""
    return top_k(catalogue(spark, tables_dir), [F.col("gross").desc()] + _by_votes_title(), k) \
        .select("position", "director", "actors", "gross")


TOP_DIRECTOR_CAST_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY gross DESC, votes DESC, title) AS INTEGER) AS position,
       director, actors, gross
FROM catalogue ORDER BY gross DESC, votes DESC, title LIMIT 15"""


def top_director_genre(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Director, genres and metascore of the ``k`` films with the highest metascore."""
    return top_k(catalogue(spark, tables_dir), [F.col("metascore").desc()] + _by_votes_title(), k) \
        .select("position", "director", "genres", "metascore")


TOP_DIRECTOR_GENRE_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY metascore DESC, votes DESC, title) AS INTEGER) AS position,
       director, genres, metascore
FROM catalogue ORDER BY metascore DESC, votes DESC, title LIMIT 15"""


def recommend_movies(spark: SparkSession, tables_dir: str, max_minutes: int = 150, min_rating: float = 7.5,
                     genre: str = "Drama", min_metascore: int = 60) -> DataFrame:
    """Films inside runtime, rating and metascore bounds whose genres contain ``genre``, most voted first."""
    hits = catalogue(spark, tables_dir).where(
        (F.col("minutes") <= max_minutes) & (F.col("rating") >= min_rating)
        & (F.col("metascore") >= min_metascore) & F.col("genres").contains(genre)).select("title", "votes")
    ranked = global_rank(hits, "votes", ["title"], descending=True, kind="row_number", out="position")
    return ranked.select(F.col("position").cast("int"), "title", "votes")


RECOMMEND_MOVIES_SQL = C + """
SELECT CAST(row_number() OVER (ORDER BY votes DESC, title) AS INTEGER) AS position, title, votes
FROM catalogue WHERE minutes <= 150 AND rating >= 7.5 AND metascore >= 60 AND contains(genres, 'Drama')"""
