"""Keys that break a rule are found without carrying whole rows. The rows are made up for the test."""

from mercata.operators.quality import count_duplicate_keys, count_orphans, duplicate_keys, orphan_keys


def test_bad_keys_come_once_and_nulls_never(spark):
    rows = spark.createDataFrame([(1, 7), (1, 8), (2, 9), (3, 9), (None, None), (None, 7)], "id int, parent int")
    parents = spark.createDataFrame([(7,), (7,), (None,)], "key int")
    assert [tuple(r) for r in duplicate_keys(rows, ["id"]).collect()] == [(1,)]
    assert sorted(map(tuple, orphan_keys(rows, "parent", parents, "key").collect())) == [(8,), (9,)]


def test_keys_that_break_a_rule_bring_the_number_of_their_rows(spark):
    rows = spark.createDataFrame([(1, 7), (1, 8), (2, 8), (None, None), (None, 9)], "id int, parent int")
    parents = spark.createDataFrame([(7,), (None,)], "key int")
    duplicates, orphans = duplicate_keys(rows, ["id"], "n"), orphan_keys(rows, "parent", parents, "key", "n")
    assert [tuple(r) for r in duplicates.collect()] == [(1, 2)]
    assert sorted(map(tuple, orphans.collect())) == [(8, 2), (9, 1)]
    assert (count_duplicate_keys(duplicates, "n").first()[0], count_orphans(orphans, "n").first()[0]) == (2, 3)
    none = duplicate_keys(rows.limit(0), ["id"], "n")
    assert count_duplicate_keys(none, "n").first()[0] == 0
