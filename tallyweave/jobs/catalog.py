"""Jobs that load the artist catalog from CSV exports, refresh it and report on it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from tallyweave.functions.text import split_tags
from tallyweave.operators import tags
from tallyweave.operators.ranking import rows_at_max
from tallyweave.operators.upsert import latest_per_key, upsert
from tallyweave.sources.batched import SnapshotTable
from tallyweave.sources.delimited import (
    find_malformed_records,
    parse_quoted_records,
    parse_unquoted_records,
)
from tallyweave.sources.lines import get_line_order_columns, read_lines, skip_headers
from tallyweave.sources.tables import overwrite_table, write_table

# Schema of the catalog and its exports, with columns in file order.
ARTIST_SCHEMA = (
    StructType()
    .add("mbid", StringType())
    .add("artist_mb", StringType())
    .add("artist_lastfm", StringType())
    .add("country_mb", StringType())
    .add("country_lastfm", StringType())
    .add("tags_mb", StringType())
    .add("tags_lastfm", StringType())
    .add("listeners_lastfm", LongType())
    .add("scrobbles_lastfm", LongType())
    .add("ambiguous_artist", BooleanType())
)
ARTIST = "artist_lastfm"
LISTENERS = "listeners_lastfm"
PLAYS = "scrobbles_lastfm"
FEATURED_TAG = "witch house"
FEATURED_COUNTRY = "Russia"


def with_tags_and_country(artists: DataFrame, trim: bool = False) -> DataFrame:
    """Add a `tags` array and a `country` column (null if empty) from the Last.fm fields."""
    country = nullif("country_lastfm", lit(""))
    return artists.withColumns(
        {"tags": split_tags("tags_lastfm", trim=trim), "country": country}
    )


def load_artists(
    spark: SparkSession, source_path: str, table: str, location: str | None = None
) -> DataFrame:
    """Create or overwrite the typed artist table from a CSV export, splitting on every comma regardless of quoting."""
    records = parse_unquoted_records(
        skip_headers(read_lines(spark, source_path)), ARTIST_SCHEMA
    )
    return overwrite_table(records.select(*ARTIST_SCHEMA.names), table, location)


def load_quoted_artists(
    spark: SparkSession,
    source_path: str,
    table: str,
    quarantine_folder: str,
    location: str | None = None,
) -> DataFrame:
    """Overwrite a table with an export's well-formed CSV records and quarantine the malformed lines."""
    lines = skip_headers(read_lines(spark, source_path))
    write_table(find_malformed_records(lines, ARTIST_SCHEMA), quarantine_folder)
    return overwrite_table(parse_quoted_records(lines, ARTIST_SCHEMA), table, location)


def report_popularity(
    spark: SparkSession,
    source_path: str,
    table: str,
    location: str | None = None,
    tag: str = FEATURED_TAG,
    country: str = FEATURED_COUNTRY,
) -> DataFrame:
    """Load an export into a table and return four popularity reports as rows of `report`, `name` and `amount`.

    The reports cover the most played artist, the most frequent tag, the artists with the most listeners within the top
    ten tags, and the most played artists for the given `tag` and `country`.
    """
    artists = with_tags_and_country(load_artists(spark, source_path, table, location))
    reports = {
        "top_artist": rows_at_max(artists, PLAYS).select(ARTIST, PLAYS),
        "top_tag": tags.top_tags(tags.count_tags(artists), 1).drop("place"),
        "top_tag_artists": tags.top_in_top_tags(artists, ARTIST, LISTENERS),
        "tag_country_artists": tags.top_with_tag(
            artists.where(col("country_lastfm") == country), tag, ARTIST, PLAYS
        ),
    }
    report_dfs = (
        df.select(lit(report), "*").toDF("report", "name", "amount")
        for report, df in reports.items()
    )
    return reduce(DataFrame.union, report_dfs)


def refresh_charts(
    spark: SparkSession, catalog_path: str, table: str, location: str | None = None
) -> DataFrame:
    """Overwrite a table with the ten most played artists per country and tag from a Parquet catalog."""
    artists = with_tags_and_country(spark.read.parquet(catalog_path)).where(
        "country IS NOT NULL"
    )
    return overwrite_table(
        tags.top_per_group_and_tag(artists, ["country"], ARTIST, PLAYS), table, location
    )


def refresh_catalog(
    spark: SparkSession, catalog_path: str, export_path: str, table_folder: str
) -> DataFrame:
    """Upsert a partial export into the catalog in `table_folder` and return the catalog with each row's `outcome`.

    The first run initializes the catalog from the Parquet table at `catalog_path`. The export is deduplicated to its
    last record per `mbid`, so reapplying it leaves artist data unchanged. A failed merge keeps the previous snapshot.
    """
    table = SnapshotTable(spark, table_folder)
    if not table.exists():
        table.replace(spark.read.parquet(catalog_path), "catalog")
    records = parse_quoted_records(
        skip_headers(read_lines(spark, export_path)), ARTIST_SCHEMA
    )
    changes = latest_per_key(records, "mbid", get_line_order_columns(export_path))
    table.replace(
        upsert(table.read().select(*ARTIST_SCHEMA.names), changes, "mbid"),
        f"merge {len(table.labels())}",
    )
    return table.read()
