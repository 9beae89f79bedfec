"""Shapes of physical plans: the joins, scans and expressions chosen for scale."""

from __future__ import annotations

import os

import pytest

from pricewise.plans import scoring, transfers
from pricewise.plans.ingest import ingest_strict, read_back


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_statistics_are_broadcast_not_shuffled(spark, sf001):
    df = transfers.group_features(spark, sf001)
    df.collect()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_scans_push_filters_and_prune_columns(spark, sf001):
    df = scoring.error_by_type(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in text
    assert "transaction_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_year_filter_prunes_partitions(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        # Made-up sale records for the test.
        f.write("transaction_id,price,date_of_transfer,postcode,property_type,old_new,duration,paon,saon,"
                "street,locality,town_city,district,county,ppd_category,record_status\n")
        for i, year in enumerate((2021, 2022, 2023, 2023)):
            f.write(f'"{{{i}}}","{100000 + i}","{year}-05-01 00:00","AB1 2CD","D","N","F","1","","A ROAD","",'
                    f'"TOWN","DISTRICT","COUNTY","A","A"\n')
    table = os.path.join(scratch_dir, "clean")
    ingest_strict(spark, folder, table)
    df = read_back(spark, table).filter("year = 2023")
    assert df.count() == 2
    text = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = text.split("PartitionFilters: [")[1].split("]")[0]
    assert "= 2023" in partition_filters


def test_a_second_run_replaces_what_readers_see(spark, scratch_dir):
    from pricewise.sources.tables import read_table, replace_table, write_features, write_partitioned

    table = lambda n: spark.createDataFrame([(2020 + i, "D", i) for i in range(n)], "year int, property_type string, price int")
    for write in (write_partitioned, write_features):
        path = f"{scratch_dir}/{write.__name__}"
        replace_table(spark, path, lambda folder: write(table(3), folder))
        first = read_table(spark, path)
        replace_table(spark, path, lambda folder: write(table(2), folder))
        assert read_table(spark, path).count() == 2 and first.count() == 3

        def fails(folder):
            write(table(1), folder)
            raise OSError("made up for the test")

        with pytest.raises(OSError):
            replace_table(spark, path, fails)
        assert read_table(spark, path).count() == 2
