"""Merges into bucketed tables: equal to their SQL, and without a shuffle of the target."""

import uuid

import pytest

from compare import assert_same, duck
from strata.operators.bucketed import bucketing, merge_bucketed, write_bucketed
from strata.operators.merge import merge_into
from strata.plans import trades
from strata.session import new_path


@pytest.fixture
def no_broadcasts(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def scans_behind_exchanges(df, table):
    """Exchanges in a plan that lie above a scan of the table, with no join between them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found = []
    for at, line in enumerate(lines):
        if "FileScan" in line and table in line:
            for above in reversed(lines[:at]):
                if "Join" in above:
                    break
                if "Exchange" in above:
                    found.append(above)
    return found


def test_merge_into_buckets(spark, tiny, no_broadcasts):
    first, second, third = (f"book_{uuid.uuid4().hex[:8]}" for _ in range(3))
    book, source = trades.read_book(spark, tiny), trades.upsert_source(spark, tiny)
    write_bucketed(book, first, new_path(spark, "test/bucketed"), trades.KEYS, 8)
    merge_bucketed(spark, first, source, second, new_path(spark, "test/bucketed"), update_columns=trades.CHANGE_COLUMNS)
    assert_same(spark.table(second), duck(tiny), trades.UPSERTED_BOOK_SQL)
    assert bucketing(spark, second) == (trades.KEYS, 8)
    assert spark.table(first).count() == book.count()
    for table in (first, second):
        assert not scans_behind_exchanges(merge_into(spark.table(table), source, trades.KEYS), table)
    merge_bucketed(spark, second, source, third, new_path(spark, "test/bucketed"), delete_when_matched=True, insert_if_not_matched=False)
    left = spark.table(second).join(source, trades.KEYS, "left_anti")
    assert spark.table(third).count() == left.count() < spark.table(second).count()
    for table in (first, second, third):
        spark.sql(f"DROP TABLE {table}")


def test_repeated_source_keys_and_plain_tables_are_refused(spark, tiny):
    name, plain = (f"book_{uuid.uuid4().hex[:8]}" for _ in range(2))
    book = trades.read_book(spark, tiny)
    write_bucketed(book.limit(0), name, new_path(spark, "test/bucketed"), trades.KEYS, 4)
    source = book.where("event_date IS NOT NULL").limit(3)
    with pytest.raises(ValueError, match="repeats key"):
        merge_bucketed(spark, name, source.union(source), plain, new_path(spark, "test/bucketed"))
    source.write.option("path", new_path(spark, "test/plain")).saveAsTable(plain)
    with pytest.raises(ValueError, match="not bucketed"):
        bucketing(spark, plain)
    for table in (name, plain):
        spark.sql(f"DROP TABLE {table}")
