"""Cascades, blocked deletes and versions. All rows are made up for the test."""

import pytest

from mercata.operators.referential import Reference, cascade_delete, publish_tables, published_table

KEYS = {"region": "id", "shop": "id", "sale": "id", "audit": "id"}
REFERENCES = [Reference("shop", "region", "region"), Reference("sale", "shop", "shop"), Reference("audit", "sale", "sale", cascades=False),
              Reference("region", "within", "region")]


@pytest.fixture(scope="module")
def tables(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, columns)

    return {"region": table([(1, None), (2, None), (3, 2), (4, None), (None, 1)], "id int, within int"),
            "shop": table([(10, 1), (20, 2), (30, 3), (40, 4), (50, None), (60, 99), (10, 1)], "id int, region int"),
            "sale": table([(100, 10), (200, 20), (300, 30), (400, 40), (500, 50)], "id int, shop int"),
            "audit": table([(7, 400), (8, 500), (9, None)], "id int, sale int")}


def left(found, name):
    return sorted((r.id for r in found[name].collect()), key=str)


def test_three_levels_go_and_a_blocked_delete_stays_whole(spark, tables):
    found, blocked = cascade_delete(tables, KEYS, REFERENCES, "region", spark.createDataFrame([(1,), (2,), (4,), (77,), (None,)], "id int"))
    assert [r.root for r in blocked.collect()] == [4]
    assert left(found, "region") == [4, None]
    assert left(found, "shop") == [40, 50, 60] and left(found, "sale") == [400, 500] and left(found, "audit") == [7, 8, 9]


def test_a_row_that_goes_too_does_not_block(spark, tables):
    both = [*REFERENCES, Reference("audit", "sale", "sale")]
    found, blocked = cascade_delete(tables, KEYS, both, "region", spark.createDataFrame([(4,)], "id int"))
    assert blocked.isEmpty() and left(found, "audit") == [8, 9] and left(found, "region") == [1, 2, 3, None]


def test_references_in_a_circle_end(spark):
    staff = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 4), (5, None)], "id int, boss int")
    found, _ = cascade_delete({"staff": staff}, {"staff": "id"}, [Reference("staff", "boss", "staff")], "staff", staff.where("id = 2").select("id"))
    assert left(found, "staff") == [4, 5]


def test_readers_see_the_old_version_until_the_new_one_is_whole(spark, tmp_path):
    path, old = str(tmp_path / "out"), spark.range(3)
    publish_tables(spark, {"a": old, "b": old}, path)
    broken = spark.range(5).selectExpr("if(id < 9, cast(raise_error('stopped halfway') AS bigint), id) AS id")
    with pytest.raises(Exception, match="stopped halfway"):
        publish_tables(spark, {"a": spark.range(5), "b": broken}, path)
    assert published_table(spark, path, "a").count() == published_table(spark, path, "b").count() == 3
    publish_tables(spark, {"a": spark.range(5), "b": spark.range(5)}, path)
    assert published_table(spark, path, "a").count() == published_table(spark, path, "b").count() == 5
