"""The printing programs, and sinks that must not overwrite."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from webtally.__main__ import PROGRAMS
from webtally.operators import shop as S
from webtally.plans import people

EXPECTED = {"traffic": ["keyword", "Default"], "dashboard": ["display", "|39 "], "users": ["Orders of 2014:", "userId: 10, maxPrice:"],
            "population": ["Men over 180:", "avg_male_height"], "people": ["Name: ", "bigint", "age"]}


@pytest.mark.parametrize("name", PROGRAMS)
def test_program_prints_its_reports(spark, sf0001, capfd, name):
    PROGRAMS[name](spark, sf0001)
    printed = capfd.readouterr().out
    assert all(text in printed for text in EXPECTED[name]), printed


def test_people_table_is_never_overwritten(spark, sf0001, tmp_dir):
    first = people.people_json_to_parquet(spark, sf0001, f"{tmp_dir}/people")
    rows = sorted(map(tuple, first.collect()), key=str)
    with pytest.raises(AnalysisException):
        people.people_json_to_parquet(spark, sf0001, f"{tmp_dir}/people")
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/people").collect()), key=str) == rows


def test_header_rows_are_dropped_wherever_they_are(spark):
    """Made-up shop lines; fields before the tenth do not matter."""
    fields = "1,2,3,4,5,6,7,8,9,"
    lines = [fields + "gender,x", fields + "0,x", "", fields + '"gender",x', fields + " gender,x", "1,2", fields + "gender,x", fields + '"1,""2"",",x']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, row_no long, line string")
    got = [(r.seq, r.row_no, r.value) for r in S.gender_messages(df).orderBy("seq").collect()]
    assert got == [(1, 1, "0"), (2, 4, " gender"), (3, 5, ""), (4, 7, '1,"2",')]
