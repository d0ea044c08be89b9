"""What reaches files and SQL users: CSV text as stored, shares rounded once."""

from __future__ import annotations

import csv
import glob
from rxreach.sources.sinks import write_csv


def test_csv_keeps_spaces_and_doubles_quotes(spark, scratch):
    rows = [(" CA", 'O"Neil, J', ""), ("TX ", "plain", None)]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), f"{scratch}/out", single_file=True)
    with open(glob.glob(f"{scratch}/out/part-*")[0], newline="") as lines:
        assert list(csv.reader(lines)) == [["a", "b", "c"], [" CA", 'O"Neil, J', ""], ["TX ", "plain", ""]]
