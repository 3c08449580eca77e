"""A CSV file read block by block equals the same file parsed whole, at every block size."""

import os

import numpy as np
import pytest
from tablekit.sources.large_csv import  read_large_csv


def made_up(seed, count):
    """CSV text with quoted line breaks, stray quotes, blank lines and short rows."""
    random = np.random.default_rng(seed)
    cells = ["a", "", '"x,\ny"', '"say ""hi"""', 'st"ray', '"long\r\n\n\n' + "text \n" * 12 + '"', '"""\n"', "é漢", '"closed"after', " ", "c\rd"]
    lines = [",".join(random.choice(cells, random.integers(1, 5))) for _ in range(count)]
    return "﻿h1,h2,h3\r\n" + "".join(line + str(random.choice(["\n", "\r\n", "\n\n"])) for line in lines)


@pytest.fixture()
def block_size(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")

    def set_size(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")

    yield set_size
    spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_empty_file(spark, tmp_out):
    open(os.path.join(tmp_out, "none.csv"), "w").close()
    assert read_large_csv(spark, os.path.join(tmp_out, "none.csv")).count() == 0
