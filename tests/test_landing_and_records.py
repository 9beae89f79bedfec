"""CSV landing rules, the current-record reduction and the change-feed merge.

The record jobs have no exact SQL statement (ties may go either way), so they
are checked against straightforward Python versions of the same rules.
"""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from pricewise import presets
from pricewise.plans.ingest import ingest_permissive, ingest_strict
from pricewise.sources import csv_files as CSV


def test_strict_and_permissive_readers_on_small_file(spark, scratch_dir):
    from pyspark.sql import types as T

    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as f:
        # A made-up file: good, short, long, quoted and badly typed records.
        f.write('k,v,w\na,1,x\nb,bad,y\nc,3\nd,4,z,extra\ne,5,""\nf,6,"p ""q"", r"\n\ng,+7,q\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("k", "v", "w")] +
                          [T.StructField(CSV.CORRUPT, T.StringType())])
    landed = (spark.read.schema(schema).options(**CSV.CSV_OPTIONS).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CSV.CORRUPT).csv(path))
    landed = CSV._require_every_field(landed)
    ok = landed.filter(F.col(CSV.CORRUPT).isNull() & CSV.price_text_ok(F.col("v")))
    kept = {r.k: r.w for r in ok.collect()}
    assert kept.keys() == {"a", "e", "f"}
    assert kept["e"] in ("", None) and kept["f"] == 'p "q", r'
    # A count prunes columns; the field-count rule must hold all the same.
    assert ok.count() == 3


def test_field_count_ignores_quoted_commas(spark):
    lines = ['a,b,c', '"a,b",c', '"p ""q"", r",x', 'a,,', '"",""']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.n for r in df.select(CSV.field_count(F.col("line")).alias("n")).collect()] == [3, 2, 2, 3, 2]


def python_records(lines):
    """Strict and permissive records of raw lines, by the landing rules."""
    by_file = {}
    for r in sorted(lines, key=lambda r: r.line_no):
        by_file.setdefault(r.file_name, []).append(r)
    strict, rejected, permissive = [], [], []
    for rows in by_file.values():
        for r in rows[1:]:
            if r.line == "":
                continue
            fields = next(csv.reader(io.StringIO(r.line)))
            fields = [f if f != "" else None for f in fields]
            price = fields[1] if len(fields) > 1 else None
            good_price = price is None or (price.lstrip("-").isdigit() and price.count("-") <= 1
                                           and not price.startswith("--") and -2**31 <= int(price) < 2**31
                                           and price.lstrip("-") == price[price.startswith("-"):])
            padded = (fields + [None] * 16)[:16]
            permissive.append(padded[0])
            if len(fields) != 16:
                rejected.append((r.line_no, "field_count"))
            elif not good_price:
                rejected.append((r.line_no, "price"))
            else:
                strict.append(tuple(padded))
    return strict, rejected, permissive


def test_landing_rules_match_python_on_raw_lines(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/transfer_lines.parquet")
    strict, rejected, permissive = python_records(lines.collect())
    got_rejected = sorted((r.line_no, r.reason) for r in CSV.malformed_lines(lines).collect())
    assert got_rejected == sorted(rejected)
    folder = os.path.join(scratch_dir, "csv")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").text(folder))
    table = ingest_strict(spark, folder, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "q"))
    got_ids = sorted(r.transaction_id or "" for r in table.collect())
    assert got_ids == sorted(s[0] or "" for s in strict)
    df, loaded = ingest_permissive(spark, folder, os.path.join(scratch_dir, "landed"))
    assert loaded == len(permissive) == df.count()
    assert len(strict) + len(rejected) == len(permissive)


def test_blank_lines_raw_lines_and_empty_types_survive_landing(spark, scratch_dir):
    from pricewise.plans.ingest import read_back
    from pricewise.streaming.csv_ingest import run_available

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    tail = '"AB1 2CD","{}","N","F","1","","A ROAD","","TOWN","DISTRICT","COUNTY","A","A"'
    # Made-up records: good, all-space type, no type, badly written prices, a line of spaces, a short one.
    good = '"{1}","100","2021-05-01 00:00",' + tail.format("D")
    spaces = '"{2}","100","2021-05-01 00:00",' + tail.format("  ")
    none = '"{3}","100","2021-05-01 00:00",' + tail.format("")
    signed = '"{4}",+7,"2021-05-01 00:00",' + tail.format("D")
    pounds = '"{5}","\u00a3250000","2021-05-01 00:00",' + tail.format("D")
    records = [good, spaces, none, signed, pounds, "   ", "short,1"]
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(presets.RAW_COLUMNS), *records[:5], "", *records[5:]]) + "\n")
    types = {"{1}": "D", "{2}": "", "{3}": None}
    rejected = {(signed, "price"), (pounds, "price"), ("   ", "field_count"), ("short,1", "field_count")}

    strict = ingest_strict(spark, landing, f"{scratch_dir}/strict", f"{scratch_dir}/rejected")
    assert {r.transaction_id: r.property_type for r in strict.collect()} == types
    run_available(spark, landing, f"{scratch_dir}/stream", f"{scratch_dir}/stream_rejected", f"{scratch_dir}/progress")
    assert {r.transaction_id: r.property_type for r in read_back(spark, f"{scratch_dir}/stream").collect()} == types
    for folder in ("rejected", "stream_rejected"):
        rows = spark.read.parquet(f"{scratch_dir}/{folder}").collect()
        assert len(rows) == 4 and {(r.line, r.reason) for r in rows} == rejected
        assert all(r.file_name.endswith("a.csv") for r in rows)
    landed, loaded = ingest_permissive(spark, landing, f"{scratch_dir}/permissive")
    assert loaded == len(records)
    assert {r.transaction_id for r in landed.collect()} == {"{1}", "{2}", "{3}", "{4}", "{5}", "   ", "short"}


def python_dedupe(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.transaction_id, []).append(r)
    out = {}
    for k, g in groups.items():
        if any(r.record_status == "D" for r in g):
            continue
        cands = [r for r in g if r.record_status == "C"] or g
        top = max((r.price is not None, r.price or 0) for r in cands)
        out[k] = {tuple(r) for r in cands if (r.price is not None, r.price or 0) == top}
    return out


def python_apply(base_rows, feed_rows):
    table = {r.transaction_id: tuple(r) + (None,) for r in base_rows}
    last = {}
    for r in sorted(set(feed_rows), key=lambda r: (r.published_at, r.line_no)):
        last[r.transaction_id] = r
    for k, r in last.items():
        if r.record_status == "D":
            table.pop(k, None)
        else:
            table[k] = tuple(r[c] for c in presets.RAW_COLUMNS) + (r.published_at,)
    return table


def _one_sale(spark, price, line_no, month=1, sale="{1}"):
    """A made-up feed record that changes a sale."""
    row = (sale, price, "2024-01-01 00:00", "AB1 2CD", "D", "N", "F", "1", None, "A ROAD", None, "TOWN", "DISTRICT", "COUNTY",
           "A", "C")
    return spark.createDataFrame([row], presets.RAW_SCHEMA).withColumns(
        {"published_at": F.to_timestamp(F.lit(f"2024-{month:02d}-28")), "line_no": F.lit(line_no).cast("bigint")})
