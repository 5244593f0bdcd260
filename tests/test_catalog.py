import math
import random
from collections import defaultdict

import pytest

from tallyweave.jobs import catalog
from tallyweave.operators import cooccurrence, tags
from tallyweave.operators.cooccurrence import find_related_tags
from tallyweave.operators.upsert import upsert
from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import generate_unique_name
from tallyweave.queries import catalog_sql
from tallyweave.queries.catalog import (
    approx_artists_per_tag,
    top_artists_for_tag_and_country,
)
from tests.compare import (
    assert_same_rows,
    data_folder,
    get_physical_plan,
    run_sql,
    to_tuples,
)

HEADER = ",".join(catalog.ARTIST_SCHEMA.names)


def write_export(folder, **files):
    folder.mkdir()
    for name, records in files.items():
        (folder / f"{name}.csv").write_text("\n".join([HEADER, *records]) + "\n")
    return str(folder)


def test_popularity_report_on_small_export(spark, tmp_path):
    source = write_export(
        tmp_path / "export",
        first=[
            "1,,A,,X,,rock;dark wave,10,100,true",
            "2,,B,,X,,rock; dark wave,30,100,false",
        ],
        second=[
            "3,,C,,Y,,pop;;pop;rock,20,50,",
            "4,,D,,Y,,,40,\\N,",
            "5,,E,,X,,\\N,50,1,",
        ],
    )
    assert_same_rows(
        catalog.report_popularity(
            spark, source, generate_unique_name("artists"), tag="dark wave", country="X"
        ),
        [
            ("top_artist", "A", 100),
            ("top_artist", "B", 100),
            ("top_tag", "rock", 3),
            ("top_tag_artists", "A", 10),
            ("top_tag_artists", "B", 30),
            ("top_tag_artists", "C", 20),
            ("tag_country_artists", "A", 100),
        ],
    )


def test_load_overwrites_existing_table(spark, tmp_path):
    table = generate_unique_name("artists")
    catalog.load_artists(spark, write_export(tmp_path / "old", a=["1", "2"]), table)
    new_source = write_export(tmp_path / "new", a=['3,"x, y"'])
    for _ in range(2):
        assert_same_rows(
            catalog.load_artists(spark, new_source, table),
            [("3", '"x', ' y"', *[None] * 7)],
        )


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    # The malformed records are synthetic test data.
    source = write_export(
        tmp_path / "export",
        a=['1,"x, y",,,,,,5,6,true', "2,short", "", '3,"open,,,,,,5,6,true'],
    )
    loaded_df = catalog.load_quoted_artists(
        spark, source, generate_unique_name("artists"), f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        loaded_df.select("mbid", "artist_mb", "listeners_lastfm"), [("1", "x, y", 5)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("line_id")
    assert [row.reason for row in quarantine_df.collect()] == [
        "field_count",
        "blank",
        "quoting",
    ]


def test_catalog_refresh_is_idempotent_for_artist_data(spark, tmp_path):
    existing_rows = [(mbid, "old", *[None] * 8) for mbid in ("1", "1", "2", None)]
    spark.createDataFrame(existing_rows, catalog.ARTIST_SCHEMA).write.parquet(
        f"{tmp_path}/artists"
    )
    source = write_export(
        tmp_path / "export",
        a=["3,new,,,,,,,,", "1,earlier,,,,,,,,"],
        b=["1,later,,,,,,,,"],
    )
    expected_existing = [
        ("2", "old", "kept"),
        (None, "old", "kept"),
        ("1", "later", "updated"),
    ]
    for outcome in ("inserted", "updated"):
        merged_df = catalog.refresh_catalog(
            spark, f"{tmp_path}/artists", source, f"{tmp_path}/table"
        )
        assert_same_rows(
            merged_df.select("mbid", "artist_mb", "outcome"),
            [*expected_existing, ("3", "new", outcome)],
        )


def test_upsert_replaces_all_rows_of_a_hot_key(spark, any_size):
    target_df = create_small_dataframe(
        spark,
        [(1, "a")] * 30 + [(None, "b")] * 10 + [(2, "c"), (3, "d")],
        "key int, value string",
    )
    changes_df = create_small_dataframe(
        spark, [(1, "x"), (3, None), (4, "z")], "key int, value string"
    )
    expected_upserts = [(1, "x", "updated"), (3, None, "updated"), (4, "z", "inserted")]
    assert_same_rows(
        upsert(target_df, changes_df, "key"),
        [(None, "b", "kept")] * 10 + [(2, "c", "kept"), *expected_upserts],
    )


def related_by_brute_force(rows, k):
    owners_by_tag = defaultdict(set)
    for owner, owner_tags in rows:
        for tag in owner_tags:
            owners_by_tag[tag].add(owner)
    for tag, owners in owners_by_tag.items():
        shared_counts = {
            other: len(owners & other_owners)
            for other, other_owners in owners_by_tag.items()
            if other != tag and owners & other_owners
        }
        similarities = {
            other: count / math.sqrt(len(owners) * len(owners_by_tag[other]))
            for other, count in shared_counts.items()
        }
        ranked = sorted(
            (-round(cosine, 9), other) for other, cosine in similarities.items()
        )
        for rank, (_, other) in enumerate(ranked[:k], 1):
            yield tag, rank, other, shared_counts[other], similarities[other]


@pytest.mark.parametrize("widest_listed", [3, 20, 1000])
def test_related_tags_match_brute_force_with_heavily_tagged_owners(
    spark, widest_listed
):
    rng = random.Random(5)
    tag_names = [f"tag{i}" for i in range(90)]
    rows = [
        (owner, rng.choices(tag_names[:60], k=rng.randint(1, 6))) for owner in range(80)
    ]
    rows += [
        (-1, tag_names[:50]),
        (-1, tag_names[40:85]),
        (-2, tag_names[30:70]),
        (-3, tag_names[::3]),
    ]
    related_df = find_related_tags(
        create_small_dataframe(spark, rows, "owner int, tags array<string>"),
        "owner",
        4,
        widest_listed,
    )
    assert_same_rows(related_df, related_by_brute_force(rows, 4))


@pytest.mark.parametrize("widest_listed", [2, 1000])
def test_ties_at_nine_decimals_break_by_ascending_tag(spark, widest_listed):
    single_tag_expr = "array(if(id = 120000, 'a', element_at(array('a', 'x', 'y', 'z'), int(id % 4 + 1))))"
    df = spark.range(3, 120_001).selectExpr(
        "id AS owner",
        f"if(id = 3, array('a', 'x', 'y', 'z'), {single_tag_expr}) AS tags",
    )
    related_df = find_related_tags(df, "owner", 1, widest_listed).select(
        "tag", "related_tag"
    )
    assert_same_rows(related_df, [("a", "x"), ("x", "a"), ("y", "a"), ("z", "a")])


def test_pair_expansion_skips_owner_with_all_tags_among_heavily_tagged_owners(
    spark, monkeypatch
):
    original_spread_pairs = cooccurrence._spread_pairs
    expanded_owners = set()

    def spy_spread_pairs(owner_tags_df):
        expanded_owners.update(
            owner for (owner,) in owner_tags_df.select("owner").collect()
        )
        return original_spread_pairs(owner_tags_df)

    monkeypatch.setattr(cooccurrence, "_spread_pairs", spy_spread_pairs)
    monkeypatch.setattr(cooccurrence, "MOST_FAMILIES", 16)
    rng = random.Random(1)
    tag_names = [f"tag{i}" for i in range(400)]
    rows = [
        (-1, tag_names),
        *((owner, rng.sample(tag_names, 40)) for owner in range(80)),
    ]
    related_df = find_related_tags(
        create_small_dataframe(spark, rows, "owner int, tags array<string>"),
        "owner",
        30,
        widest_listed=10,
    )
    assert_same_rows(related_df, related_by_brute_force(rows, 30))
    assert expanded_owners and -1 not in expanded_owners


def test_owner_estimates_are_exact_for_small_tags_and_close_for_large_ones(spark):
    folder = data_folder("sf0.01")
    assert_same_rows(
        approx_artists_per_tag(spark, folder),
        to_tuples(run_sql(catalog_sql.ARTISTS_PER_TAG, folder)),
    )
    large_df = spark.range(200_000).selectExpr(
        "string(id) AS owner", "array('rock') AS tags"
    )
    estimate = tags.estimate_distinct_owners(large_df, "owner").first().estimate
    assert estimate == pytest.approx(200_000, rel=0.05)
    assert (
        tags.estimate_distinct_owners(large_df.union(large_df).repartition(3), "owner")
        .first()
        .estimate
        == estimate
    )


def test_country_filter_is_pushed_down_to_scan(spark):
    plan = get_physical_plan(
        top_artists_for_tag_and_country(spark, data_folder("sf0.001"))
    )
    assert "EqualTo(country_lastfm,Russia)" in plan
    assert "mbid" not in plan
