"""Exported tables are written once and then left alone, and layers only if all are complete. The layers are made up."""

import os

import pytest

from terrastat.plans.layers import export_tables, load_validated_layers_to


def files(place):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(place) for f in names}


def test_existing_tables_are_skipped(spark, tmp_path):
    folder, out = str(tmp_path / "layers"), str(tmp_path / "out")
    for n, name in enumerate(("listings", "zones", "parishes")):
        spark.range(n + 2).selectExpr("id", "double('NaN') as x").write.parquet(f"{folder}/{name}.parquet")
    first = {tuple(r) for r in export_tables(spark, folder, out).collect()}
    assert first == {("listings", 2, "written"), ("zones", 3, "written"), ("parishes", 4, "written")}
    before = files(out)
    assert {tuple(r)[1:] for r in export_tables(spark, folder, out).collect()} == {(0, "skipped")}
    assert files(out) == before
    assert {r["status"] for r in export_tables(spark, folder, out, overwrite=True).collect()} == {"written"}


def test_layers_are_written_only_if_complete(spark, tmp_path):
    folder = str(tmp_path / "layers")
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (0.0, 0.0)]
    for name in ("zones", "parishes", "municipalities"):
        rows = [(1, [[ring]]), (2, None)]
        spark.createDataFrame(rows, "fid long, geom array<array<array<struct<x: double, y: double>>>>").write.parquet(f"{folder}/{name}.parquet")
    places = [(1, (-8.133108333, 39.668258333)), (2, (0.0, 0.0)), (3, None), (4, (-8.0, 39.7))]
    spark.createDataFrame(places, "fid long, geom struct<x: double, y: double>").write.parquet(f"{folder}/listings.parquet")

    def note(columns):
        spark.createDataFrame([(layer, c, "TEXT", need) for layer, c, need in columns], "layer_name string, column_name string, "
                              "declared_type string, required boolean").write.mode("overwrite").parquet(f"{folder}/layer_notes.parquet")

    note([("zones", "fid", True), ("zones", "zone_name", True), ("listings", "FID", True)])
    with pytest.raises(ValueError, match=r"listings \(FID\); zones \(zone_name\)"):
        load_validated_layers_to(spark, folder, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()

    note([("zones", "fid", True), ("zones", "zone_name", False)])
    found = {r["layer_name"]: r for r in load_validated_layers_to(spark, folder, str(tmp_path / "out")).collect()}
    assert tuple(found["zones"])[1:] == (2, 1, 1, 0.0, 4.0, 0.0, 3.0)
    listings = found["listings"]
    assert tuple(listings)[1:4] == (4, 0, 3) and abs(listings["min_x"]) < 0.01 and 11_000 < listings["max_x"] < 12_000
    written = spark.read.parquet(str(tmp_path / "out" / "listings"))
    assert written.count() == 4 and written.columns == ["fid", "geom"] and written.where("geom is null").count() == 1
