import pytest

from conftest import line_table
from textloom.plans import census

# Made-up tree records: species in field 2, height in field 6.
TREES = ["1;a;Quercus;b;c;d;10", "2;a;Quercus;b;c;d;15;extra", "3;a;Tilia;b;c;d;-3", "4;a;Tilia;b;c;d;-4",
         "5;a;Fagus", "6;a", "7;a;;;", "8;a;Acer;b;;d;20;300"]


def test_counts(spark):
    got = {r.species: r.n for r in census.trees_per_species(line_table(spark, {"t.csv": TREES})).collect()}
    assert got == {"Acer": 1, "Fagus": 1, "Quercus": 2, "Tilia": 2}


@pytest.mark.parametrize("sep, acer", [(";", 20), (";+", 300)])
def test_truncated_means(spark, sep, acer):
    got = {r.species: r.mean for r in census.mean_height_per_species(line_table(spark, {"t": TREES}), sep).collect()}
    assert got == {"Acer": acer, "Quercus": 12, "Tilia": -3}


def test_backspace_separator_as_written(spark):
    lines = line_table(spark, {"t": TREES})
    assert census.mean_height_per_species(lines, "(?:\\x08;)+").count() == 0
    marked = line_table(spark, {"t": [t.replace(";", "\b;") for t in TREES]})
    got = {r.species: r.mean for r in census.mean_height_per_species(marked, "(?:\\x08;)+").collect()}
    assert got == {"Acer": 300, "Quercus": 12, "Tilia": -3}


def test_runs_collapsed_shift_fields(spark):
    lines = line_table(spark, {"t": ["1;a;;Acer;x;y;z;7", ";b;Fagus"]})
    got = {r.species: r.n for r in census.trees_per_species(lines, collapse_runs=True).collect()}
    assert got == {"Acer": 1, "Fagus": 1}


@pytest.mark.parametrize("height", ["12.0", "height", "2147483648", " 14", ""])
def test_invalid_heights_skip_or_fail(spark, height):
    lines = line_table(spark, {"t": TREES + [f"9;a;Quercus;b;c;d;{height};x"]})
    got = {r.species: r.mean for r in census.mean_height_per_species(lines).collect()}
    assert got["Quercus"] == 12
    with pytest.raises(Exception, match="invalid integer"):
        census.mean_height_per_species_strict(lines).collect()


def test_records_and_rejects_partition_lines(spark):
    lines = line_table(spark, {"t": TREES + ["id;site;species;genus;district;planted;height", ""]})
    ok = {r.line_no: (r.species, r.height) for r in census.parse_census_records(lines).collect()}
    rejects = {r.line_no: r.reason for r in census.census_rejects(lines).collect()}
    assert set(ok) | set(rejects) == set(range(1, 11)) and not set(ok) & set(rejects)
    assert rejects[9] == "bad_height" and rejects[10] == "too_few_fields" and rejects[5] == "too_few_fields"
    assert ok[3] == ("Tilia", -3)
    quality = census.census_quality_by_file(lines).first()
    assert (quality.lines, quality.ok, quality.too_few_fields, quality.bad_height) == (10, 5, 4, 1)


def test_species_variants(spark):
    # Made-up records spelling one species three ways (case, spaces, byte-order mark).
    lines = line_table(spark, {"t": ["1;a;Quercus robur", "2;a;quercus  robur ", "3;a;﻿Quercus robur",
                                     "4;a;Tilia cordata"]})
    rows = census.species_name_variants(lines).collect()
    assert len(rows) == 1 and rows[0].normalized == "quercus robur" and rows[0].records == 3
    assert rows[0].variants == sorted(["Quercus robur", "quercus  robur ", "﻿Quercus robur"])


def test_quantiles_rank_bounds(spark):
    heights = list(range(1, 101))
    lines = line_table(spark, {"t": [f"{h};a;Acer;b;c;d;{h}" for h in heights]})
    row = census.height_quantiles_per_species(lines).first()
    assert row.n == 100 and abs(row.p50 - 50) <= 1 and abs(row.p90 - 90) <= 1


def test_strict_means_check_every_height(spark):
    clean = census.mean_height_per_species_strict(line_table(spark, {"t": TREES}))
    assert {r.species: r["mean"] for r in clean.collect()} == {"Acer": 20, "Quercus": 12, "Tilia": -3}
    with pytest.raises(Exception, match="invalid integer"):
        census.mean_height_per_species_strict(line_table(spark, {"t": [*TREES, "9;a;Tilia;b;c;d;NA"]})).count()


def test_tallest_trees_break_ties_by_line(spark):
    found = census.tallest_trees_per_species(line_table(spark, {"b": TREES, "a": TREES}), k=3).where("species = 'Quercus'")
    assert [tuple(r)[1:] for r in found.orderBy("rank").collect()] == [(1, 15, "a", 2), (2, 15, "b", 2), (3, 10, "a", 1)]


def test_district_report_merges_spellings(spark):
    # Made-up records: two spellings of one species, a tie and a height that is no number.
    rows = ["1;a;Acer rubrum;b;North;d;10", "2;a;acer  Rubrum ;b;North;d;-25", "3;a;Tilia;b;North;d;4",
            "4;a;Ulmus;b;South;d;3", "5;a;Fagus;b;South;d;8", "6;a;Fagus;b;South;d;tall", "7;a;;b;;d;1"]
    found = census.district_tree_report(line_table(spark, {"t": rows}))
    assert sorted(map(tuple, found.collect())) == [
        ("", 1, 1, "", 1, 1, 1), ("North", 3, 2, "acer rubrum", 2, -3, 10), ("South", 2, 2, "fagus", 1, 5, 8)]
