"""Numbered lines of files that are cut into many splits."""

import random
import re

import pytest

from txmine.plans.mining import text_basket_itemsets, text_basket_rules
from txmine.sources.text_files import read_numbered_lines


@pytest.fixture
def small_splits(spark):
    """Splits of 64 bytes, so that line ends of two bytes fall on their bounds too."""
    kept = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in kept:
        spark.conf.set(key, "64")
    yield
    for key, value in kept.items():
        spark.conf.set(key, value)


def test_lines_of_split_files_keep_their_numbers(spark, small_splits, tmp_path):
    draw = random.Random(4)
    wanted = []
    for number in range(6):
        parts = ["".join(draw.choices(["a", " ", "\t", "é", ",", '"'], k=draw.randint(0, 12))) for _ in range(200)]
        text = "".join(part + draw.choice(["\n", "\r", "\r\n"]) for part in parts) + "end" * (number % 2)
        lines = re.split("\r\n|\r|\n", text)
        folder = tmp_path / f"x={number % 3}"
        folder.mkdir(exist_ok=True)
        (folder / f"{number}.txt").write_bytes(text.encode())
        wanted += [(f"{number}.txt", n, line) for n, line in enumerate(lines if lines[-1] else lines[:-1], 1)]
    (tmp_path / "empty.txt").write_bytes(b"")
    found = read_numbered_lines(spark, str(tmp_path))
    assert sorted((r["path"].split("/")[-1], r["line_no"], r["line"]) for r in found.collect()) == sorted(wanted)
    assert spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).rdd.getNumPartitions() > 20


def test_a_folder_without_lines(spark, tmp_path):
    (tmp_path / "empty.txt").write_bytes(b"")
    assert read_numbered_lines(spark, str(tmp_path)).count() == 0
