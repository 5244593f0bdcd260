"""Queries that load the artist catalog and report artist and tag popularity.

Tags are the non-empty, semicolon-delimited values of `tags_lastfm`, with whitespace and case preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from tallyweave.functions.aggregates import weighted_mean
from tallyweave.jobs import catalog
from tallyweave.jobs.catalog import (
    ARTIST,
    FEATURED_COUNTRY,
    FEATURED_TAG,
    LISTENERS,
    PLAYS,
)
from tallyweave.operators import cooccurrence, tags
from tallyweave.operators.ranking import rows_at_max
from tallyweave.plans.workspace import generate_folder_path, generate_unique_name
from tallyweave.sources.delimited import infer_column_types
from tallyweave.sources.tables import read_table, table_path, write_table

_TOP_COUNTRIES_IN_TOP_TAGS = """
WITH uses AS (SELECT mbid, country, explode(tags) AS tag FROM {artists}),
leading_tags AS (SELECT tag FROM uses GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10)
SELECT country, count(DISTINCT mbid) AS n_artists
FROM uses
WHERE country IS NOT NULL AND tag IN (SELECT tag FROM leading_tags)
GROUP BY country
ORDER BY n_artists DESC, country
LIMIT 10
"""


def artist_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a typed artist table, splitting on commas without quote handling."""
    return catalog.load_artists(
        spark,
        _export_path(folder),
        generate_unique_name("artists"),
        generate_folder_path(spark, "artists"),
    )


def artist_quoted_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export as quoted CSV into a typed artist table, quarantining malformed lines."""
    output_path = generate_folder_path(spark, "artists")
    artists_df = catalog.load_quoted_artists(
        spark,
        _export_path(folder),
        generate_unique_name("artists"),
        f"{output_path}/quarantine",
        f"{output_path}/table",
    )
    return artists_df.drop("file_name")


def artist_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export and return the four popularity reports."""
    return catalog.report_popularity(
        spark,
        _export_path(folder),
        generate_unique_name("artists"),
        generate_folder_path(spark, "artists"),
    )


def artist_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the catalog and return the stored result with each row's merge outcome."""
    return catalog.refresh_catalog(
        spark,
        table_path(folder, "artists"),
        _export_path(folder),
        generate_folder_path(spark, "catalog"),
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of each artist and review CSV file, to detect schema drift before loading."""
    artists_df, reviews_df = (
        read_table(spark, folder, name).withColumn("source", lit(name))
        for name in ("artist_lines", "review_lines")
    )
    return infer_column_types(
        artists_df.unionByName(reviews_df), ["source", "file_name"]
    )


def most_scrobbled_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog rows tied for the highest play count."""
    return rows_at_max(read_table(spark, folder, "artists"), PLAYS).select(
        ARTIST, PLAYS
    )


def most_used_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent tag."""
    return tags.top_tags(tags.count_tags(_read_artists(spark, folder)), 1).drop("place")


def top_artists_in_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by listener count among those with any of the ten most frequent tags."""
    return tags.top_in_top_tags(_read_artists(spark, folder), ARTIST, LISTENERS)


def top_artists_for_tag_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by play count for the featured tag and country."""
    country_artists_df = _read_artists(spark, folder).where(
        col("country_lastfm") == FEATURED_COUNTRY
    )
    return tags.top_with_tag(country_artists_df, FEATURED_TAG, ARTIST, PLAYS)


def top_artists_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by listener count for each of the ten most frequent tags."""
    return tags.top_per_top_tag(_read_artists(spark, folder), ARTIST, LISTENERS)


def artist_charts_by_country_and_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return charts of the top ten artists by play count for each country and tag."""
    artists_path = table_path(folder, "artists")
    return catalog.refresh_charts(
        spark,
        artists_path,
        generate_unique_name("charts"),
        generate_folder_path(spark, "charts"),
    )


def top_tags_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's ten most frequent tags with their share of its tag occurrences."""
    return tags.top_tags_per_group(
        _read_artists(spark, folder).where("country IS NOT NULL"), ["country"]
    )


def top_countries_in_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries by number of artists with any of the ten most frequent tags, using Spark SQL."""
    return spark.sql(_TOP_COUNTRIES_IN_TOP_TAGS, artists=_read_artists(spark, folder))


def country_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's row count, distinct artist count, maximum listener count and plays per listener."""
    artists_df = _read_artists(spark, folder).where("country IS NOT NULL")
    return artists_df.groupBy("country").agg(
        count("*").alias("n_rows"),
        count_distinct("mbid").alias("n_artists"),
        F.max(LISTENERS).alias("max_listeners"),
        weighted_mean(try_divide(PLAYS, LISTENERS), weight=LISTENERS).alias(
            "plays_per_listener"
        ),
    )


def artist_tag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table with one row per tag occurrence."""
    return write_table(
        tags.explode_tags(_read_artists(spark, folder), "mbid", ARTIST, LISTENERS),
        generate_folder_path(spark, "tags"),
    )


def trimmed_tag_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage and listener statistics per tag, after trimming spaces from the tags."""
    stats_df = tags.tag_statistics(
        _read_artists(spark, folder, trim=True), "mbid", LISTENERS
    )
    return stats_df.toDF(
        "tag", "occurrences", "n_artists", "max_listeners", "mean_listeners"
    )


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's top ten co-occurring tags, ranked by the cosine similarity of their artist sets."""
    return cooccurrence.find_related_tags(_read_artists(spark, folder), "mbid")


def approx_artists_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct artist count per tag."""
    return tags.estimate_distinct_owners(
        _read_artists(spark, folder), "mbid"
    ).withColumnRenamed("estimate", "artists_estimate")


def _read_artists(spark: SparkSession, folder: str, trim: bool = False) -> DataFrame:
    return catalog.with_tags_and_country(read_table(spark, folder, "artists"), trim)


def _export_path(folder: str) -> str:
    return table_path(folder, "artist_lines")
