from __future__ import annotations

import json
import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from support import scale_dir

from tessera.plans import snapshots as snap
from tessera.session import run_dir
from tessera.sources import converted, converts, scan_csv_text, write_csv_report
from tessera.sources.readers import partition_folder, read_partition, read_table, scan_keyed_json
from tessera.sources.sinks import overwrite_partitions


def test_keyed_json_flattens_with_keys_intact(spark, tmp_path):
    # Made-up catalog document for the test: keys are display names and carry data.
    doc = {"A.b/c": [{"id": "1", "name": "x"}], "a.B/c": [{"id": "2", "name": "y"}], "E": []}
    (tmp_path / "albums.json").write_text(json.dumps(doc), encoding="utf-8")
    album = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))
    rows = scan_keyed_json(spark, str(tmp_path), album).select("key", F.inline("value"))
    assert sorted(tuple(r) for r in rows.collect()) == [("A.b/c", "1", "x"), ("a.B/c", "2", "y")]


@pytest.mark.parametrize("metric", ["followers", "popularity"])
def test_daily_pivot_matches_long_rows(spark, metric):
    root = scale_dir("sf0.01")
    snapshots = read_table(spark, root, "snapshots")
    wide = snap.top_artist_daily_pivot(snapshots, snap.AS_OF, metric, 10, 10)
    long = snap.top_artist_trend(snapshots, snap.AS_OF, 10, 10).collect()
    cells = {(r.artist, str(r.snapshot_date)): r[metric] for r in long}
    days = sorted({d for _, d in cells})
    assert wide.columns == ["artist", *days]
    for row in wide.collect():
        for d in days:
            assert row[d] == cells.get((row.artist, d))
    assert wide.count() == len({a for a, _ in cells})


def test_partition_folder_round_trip_with_awkward_values(spark, tmp_path):
    # Made-up display names for the test: every printable and control ASCII character, letters outside ASCII,
    # a stray closing brace and names that differ only in case.
    names = [f"a{chr(c)}b" for c in range(1, 128)] + ["방탄소년단", "Beyoncé", "x}y", "AC/DC", "ac/dc", " lead space"]
    schema = T.StructType([T.StructField("artist", T.StringType()), T.StructField("n", T.LongType())])
    rows = [(name, i) for i, name in enumerate(names)] + [(names[0], -1)]
    store = str(tmp_path / "store")
    overwrite_partitions(spark.createDataFrame(rows, schema), store, ["artist"])
    folders = {f for f in os.listdir(store) if f.startswith("artist=")}
    assert folders == {partition_folder("artist", name) for name in names}
    for name in names:
        one = read_partition(spark, store, schema, "artist", name)
        assert one.columns == ["artist", "n"]
        assert sorted(tuple(r) for r in one.collect()) == sorted(r for r in rows if r[0] == name)
        folder = os.path.join(store, partition_folder("artist", name))
        assert all(os.path.dirname(unquote(urlparse(f).path)) == folder for f in one.inputFiles())
    assert read_partition(spark, store, schema, "artist", "absent").count() == 0
    assert read_partition(spark, store, schema, "artist", None).count() == 0


def test_csv_keeps_every_text_and_rejects_cells_of_the_wrong_type(spark):
    # Made-up cells for the test.
    texts = [" edge ", "", None, "NA", "null", 'a "quoted", b', "two\nlines", "back\\slash"]
    path = f"{run_dir(spark, 'csv')}/report"
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, name string")
    write_csv_report(rows, path, order=["id"])
    read = scan_csv_text(spark, path, ["id", "name"], multi_line=True)
    assert {int(r.id): r.name for r in read.collect()} == dict(enumerate(texts))
    schema = T.StructType.fromDDL("id long, name string")
    bad = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "id string, name string")
    assert [r.name for r in bad.where(converts(schema)).collect()] == ["a", "c"]
    assert [r.id for r in converted(bad, schema).collect()] == [1, None, None]
