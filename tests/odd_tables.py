"""Small tables of edge-case rows. All content, including the corrupted lines, is synthetic test data."""

import math
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import data_folder

ARTIST_HEADER = "mbid,a,b,c,d,e,f,listeners,plays,flag"


def price_lines():
    texts = ["10", " 2.5\t", "+.5", "7.", "-3", "1e2"]
    texts += ["", " \t", "NaN", "inf", "1e999", "1,250", "$1", "85d", "\xa04", "٣"]
    start = datetime(2024, 1, 30, 23, 59, 59)
    rows = []
    for i, text, feed_id in zip(
        range(90), cycle(texts), cycle([1, None, 2]), strict=False
    ):
        priced_at = start + timedelta(hours=7 * i)
        arrived_at = priced_at + timedelta(hours=24, microseconds=i % 2)
        nullable_priced_at = None if i % 11 == 0 else priced_at
        rows.append(
            (
                (i - 45) * 3**35,
                f"file{i % 7}",
                feed_id,
                nullable_priced_at,
                arrived_at,
                text,
            )
        )
    extras = (
        [(3, "0.1")] * 12
        + [(4, "oops")]
        + [(5, f"48000.0{n % 3}") for n in range(30)]
        + [(5, "48001")]
    )
    return rows + [
        (i + 1, f"feed{feed_id}", feed_id, start, start, text)
        for i, (feed_id, text) in enumerate(extras)
    ]


def summary_lines():
    texts = [
        "3 2.0 1.5",
        "\t5  4 0\t",
        "999999999999 48000.01 0.0001",
        "1 48000.02 0",
        "2 7",
    ]
    texts += ["0 1 1", "-4 1 1", "+4 1 1"]
    texts += [
        "1000000000000 1 1",
        "4 nan 1",
        "4 1 -1",
        "4 1 x",
        "4 1 1 1",
        "4",
        "",
        "task failed",
    ]
    rows = list(
        zip(range(len(texts)), cycle([None, None, 5, 5, 9]), texts, strict=False)
    )
    return rows + rows[:2]


def artists():
    rows = [
        ("m1", "A", "Russia", "witch house;rock;rock", 10, 100),
        ("m1", "A", "Russia", "witch house;rock;rock", 10, 100),
        ("m1", "A2", "Russia", " witch house;; ;Rock", None, None),
        ("m2", None, "Russia", "witch house", 30, 100),
        ("m3", "\U0001f3b5", "Russia; Peru", "pop;;pop; rock ", 30, 50),
        ("m4", "～", "", "pop;rock", 30, 50),
        (None, "E", None, "pop;jazz", 0, 1),
        ("", "F", "Peru", "", 5, 2),
        (None, None, None, None, None, None),
    ]
    return [
        (mbid, name, name, None, country, None, tags, *counts, None)
        for mbid, name, country, tags, *counts in rows
    ]


def artist_lines():
    first_file_lines = [
        ARTIST_HEADER,
        "m1,a,New A,,Russia,,witch house;pop,+7,9223372036854775807,TRUE",
        'm1,"a, b","say ""hi""",\\N,"\\N","",rock, 7,9223372036854775808,yes',
        'm7,a"b,c,,,,,1,2,false',
        'm8,"open,c,,,,,1,2,false',
        "m9,short",
        "m9,a,b,c,d,e,f,1,2,false,long",
        "",
        ",a,b,,,,,1.5,2,False",
    ]
    files = {
        "b.csv": first_file_lines,
        "a.csv": [ARTIST_HEADER, "m5,a,b,,,,,1,2,true", "m5,a,c,,,,,3,4,true"],
        "c.csv": ["", "x"],
    }
    return _lines(files)


def review_lines():
    records = ['"good, ""very"" good",5', "back\\slash, 4.5 ", ",3", '"",x', "\\N,"]
    records += ['"cut off', "one", "a,1,2", "", "same,1", "same,1"]
    return _lines(
        {
            "r1.csv": ["Review,Rating", *records],
            "r2.csv": ["Review,Rating"],
            "r3.csv": ['"Review', "ok,2"],
        }
    )


def feature_lines():
    texts = [
        ",".join(f"{value:.3f}" for value in row)
        for row in np.random.default_rng(1).normal(size=(30, 10))
    ]
    texts[2:8] = [
        "",
        "1,2",
        texts[0] + ",1",
        " 1e-1\t" + ",0" * 9,
        "1e999" + ",0" * 9,
        ",0" * 9,
    ]
    return [(position * 2**38, text) for position, text in enumerate(texts)][::-1]


def target_lines():
    return [
        (position * 7, "NA" if position == 11 else f"{position % 9}e1")
        for position in range(27)
    ]


def observations():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(60, 10)).tolist()
    labels = [3 * row[0] - row[4] + 20 + rng.normal() for row in features]
    features[:6] = [
        None,
        [],
        [1.0] * 9,
        [None] * 10,
        [math.nan] * 10,
        [-math.inf] + [0.0] * 9,
    ]
    labels[6:9] = [None, math.nan, math.inf]
    sites = [None if i % 3 else 1 for i in range(59)] + [2]
    return list(
        zip([i**9 - 500 for i in range(60)], sites, features, labels, strict=True)
    )[::-1]


def linear_models():
    valid_models = [(1, [1.0] * 10, 0.0), (2, [0.5] * 10, 3.0)]
    return [
        *valid_models,
        (3, [1.0] * 8, 0.0),
        (4, [math.nan] * 10, 0.0),
        (5, [1.0] * 10, math.inf),
    ]


def reviews():
    timestamps = cycle([datetime(2024, 1, 20), datetime(2024, 2, 1), None])
    texts = ["Quiet, clean ROOM!", "quiet clean room", "café\nroom  check-in"]
    texts += ["!!!", "", None, " \t", "a\xa0b ", "room " * 3000 + "end"]
    texts += ["Комната 12 room", "noisy dirty room, rude staff"]
    rows = [
        (i, None if i % 4 == 3 else i % 3, text, None if i == 1 else i % 6, posted_at)
        for i, (text, posted_at) in enumerate(zip(texts, timestamps, strict=False))
    ]
    return rows + rows[:3]


def documents():
    texts = ["Ärger über-all\nÉté 12", "été Привет, привет", None, "...", "été été"]
    return [(i, text, None, None, None) for i, text in enumerate(texts)]


def review_vectors():
    vectors = _make_vector_clusters()
    vectors += (
        [vectors[0]] * 9
        + [[2 * x for x in vectors[1]], [-x for x in vectors[2]]]
        + _make_invalid_vectors()
    )
    return [
        (i, vector, None if i % 13 == 0 else i % 5 + 1)
        for i, vector in enumerate(vectors)
    ]


def probe_vectors():
    return list(enumerate(_make_vector_clusters()[:60:20] + _make_invalid_vectors()))


BUILDERS = (
    price_lines,
    summary_lines,
    artists,
    artist_lines,
    review_lines,
    feature_lines,
    target_lines,
    observations,
    linear_models,
    reviews,
    documents,
    review_vectors,
    probe_vectors,
)


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write each edge-case table to `folder` as Parquet, with no rows if `empty` is set."""
    for builder in BUILDERS:
        file_name = f"{builder.__name__}.parquet"
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{file_name}")
        records = (
            []
            if empty
            else [dict(zip(schema.names, row, strict=True)) for row in builder()]
        )
        pq.write_table(pa.Table.from_pylist(records, schema), folder / file_name)
    return str(folder)


def _lines(files):
    lines = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    return [(i * 5, file_name, line) for i, (file_name, line) in enumerate(lines)][::-1]


def _make_vector_clusters():
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.integers(-16, 17, size=(12, 128)), 5, axis=0)
    return ((centroids + rng.integers(-8, 9, size=centroids.shape)) / 64).tolist()


def _make_invalid_vectors():
    return [
        None,
        [],
        [1.0] * 5,
        [0.0] * 127 + [-0.0],
        [None] + [1.0] * 127,
        [math.nan] * 128,
        [math.inf] * 128,
    ]
