"""Upserted tables rewrite only the parts that a batch touches."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cardlake.session import work_dir
from cardlake.streaming.upserts import part_folders, read_parts, touched_parts, upsert_parts

SCHEMA = "id bigint, value string"


def test_only_touched_parts_are_rewritten(spark):
    table = f"{work_dir(spark)}/test-{uuid.uuid4().hex}"
    part = F.col("id") % 10
    want = {n: "first" for n in range(100)}
    upsert_parts(spark.createDataFrame(list(want.items()), SCHEMA), part, table, -1)
    for epoch in range(12):
        before = part_folders(spark, table)
        changed = {epoch: f"epoch {epoch}", epoch + 10: f"epoch {epoch}", 100 + epoch: "added"}
        changes = spark.createDataFrame(list(changed.items()), SCHEMA)
        touched = touched_parts(changes, part)
        old = read_parts(spark, table, SCHEMA, epoch, touched).join(changes, "id", "left_anti")
        for _ in range(2):  # the second time is a replay
            upsert_parts(old.unionByName(changes), part, table, epoch)
        after = part_folders(spark, table)
        assert {n for n in after if after[n] != before[n]} == touched == {epoch % 10}
        want |= changed
    assert dict(read_parts(spark, table, SCHEMA).collect()) == want


def test_batch_without_rows_changes_nothing(spark):
    table = f"{work_dir(spark)}/test-{uuid.uuid4().hex}"
    none = spark.createDataFrame([], SCHEMA)
    upsert_parts(none, F.col("id"), table, 0)
    assert read_parts(spark, table, SCHEMA).isEmpty()
    upsert_parts(spark.createDataFrame([(1, "a")], SCHEMA), F.col("id"), table, 1)
    upsert_parts(none, F.col("id"), table, 2)
    assert read_parts(spark, table, SCHEMA).count() == 1
