"""Tables between steps go once they are used up; lasting ones stay."""

import os

import pytest

from ordersight.llm.storage import passing_tables, stored


def folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_passing_tables_are_removed(spark):
    before = stored(spark.range(3), "before")
    with passing_tables(spark):
        step = folder(stored(before, "step"))
        result = stored(before, "result", lasting=True)
        assert os.path.isdir(step)
    assert not os.path.exists(step)
    assert before.count() == result.count() == 3
    with pytest.raises(ValueError), passing_tables(spark):
        step = folder(stored(before, "step"))
        raise ValueError
    assert not os.path.exists(step)
    assert os.path.isdir(folder(stored(before, "after")))


def test_shuffle_files_go_once_a_table_is_stored(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, during = spark.conf.get(setting), []

    class Watched:
        """A table that notes the setting when it is written."""
        sparkSession, schema = spark, spark.range(1).schema

        @property
        def write(self):
            during.append(spark.conf.get(setting))
            return spark.range(1).write

    assert stored(Watched(), "watched").count() == 1
    assert during == ["true"] and spark.conf.get(setting) == before
