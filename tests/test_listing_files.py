"""Listing files read by many tasks, against a plain JSON reader."""

from __future__ import annotations

import json
import os
import pathlib
import random

import pytest

from caselens.sources import files

FIELDS = ("case_no", "court", "judgment_date", "list_title", "link")


def entries():
    """A made-up listing with brackets, quotes and commas in its texts and
    elements that are no objects."""
    rng = random.Random(8)
    text = lambda: "".join(rng.choice('a法[]{}",\\:\n ') for _ in range(rng.randint(0, 12)))
    odd = [7, None, "x, {", [1, [2]], {}, {"case_no": "n", "more": {"deep": [1]}}]
    return [rng.choice(odd) if rng.random() < 0.2 else {c: text() for c in FIELDS} for _ in range(300)]


@pytest.mark.parametrize("indent", [None, 0, 2])
def test_same_entries_however_the_file_is_cut(spark, tmp_out, indent):
    wanted = entries()
    path = os.path.join(tmp_out, "listing.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(wanted, file, ensure_ascii=False, indent=indent)
    want = [(i, *(x.get(c) if isinstance(x, dict) else None for c in FIELDS)) for i, x in enumerate(wanted, 1)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("128m", "1009"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            found = files.read_listing_json(spark, path)
            assert sorted(tuple(r) for r in found.collect()) == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("text", ['{"case_no": "a"}', '{"case_no": "a"}\n{"case_no": "b"}', '[{"case_no": "a"}\n{"case_no": "b"}]', '[{"case_no": "a"},\n', "7", "[1]\n[2]", "[1,\n,2]", "x"])
def test_anything_but_an_array_fails(spark, tmp_out, text):
    path = os.path.join(tmp_out, "listing.json")
    with open(path, "w") as file:
        file.write(text)
    with pytest.raises(Exception):
        files.read_listing_json(spark, path).collect()


def test_empty_arrays(spark, tmp_out):
    for i, text in enumerate(("[]", " [\n\n] \n")):
        with open(os.path.join(tmp_out, f"{i}.json"), "w") as file:
            file.write(text)
    assert files.read_listing_json(spark, tmp_out).count() == 0


def test_a_run_from_many_tasks_is_one_file(spark, tmp_out):
    # Rows of unknown size, so joins are planned for large tables, and short ones stay in many tasks.
    numbers = spark.sparkContext.parallelize([(run, i, f"案号{i}") for run in range(24) for i in range(1, 41)], 8)
    rows = numbers.toDF("run_id long, ordinal long, case_no string").selectExpr("*", "'' as court", "'' as judgment_date", "'' as list_title", "'' as link")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_listing_files(rows, f"{tmp_out}/saved")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for run in range(24):
        saved, = pathlib.Path(f"{tmp_out}/saved/run_id={run}").glob("*.txt")
        assert [x["案号"] for x in json.loads(saved.read_text(encoding="utf-8"))] == [f"案号{i}" for i in range(1, 41)]
